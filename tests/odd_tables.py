"""Small input tables covering many edge cases. All data, including malformed text, is synthetic."""

import random
from datetime import datetime, timedelta
from urllib.parse import quote

from navflow.vocabulary import SOURCE_IDS
from tests.support import SEARCH_REFERER_CLASS, make_request, site, union_tables, url

ARTICLES = [
    "Front_Page",
    "Velmora_Basin",
    "Tarn_of_Oskeld",
    "Café",
    '"Quoted"',
    "a\\Nb",
    "C++",
    "100%",
    "A/wiki/B",
    "X",
    "Marsh_Talk:_A_Primer",
    "نهر",
    # These two titles sort differently by code point than by UTF-16 code unit.
    "\N{REPLACEMENT CHARACTER}_sign",
    "\N{GRINNING FACE}_sign",
]
LOW_TRAFFIC_PAGES = ["Lonely", "velmora_Basin", "Talk:Café", "Talk:Front_Page"]
REDIRECTS = {
    "Velmora": "Velmora_Basin",
    "Oskeld": "Tarn_of_Oskeld",
    "Old_Velmora": "Velmora",
    "Editing_guide": "Talk:Café",
    "Itself": "Itself",
    "Ping": "Pong",
    "Pong": "Ping",
    "To_ping": "Ping",
    "Dangling": "Nowhere",
    "To_dangling": "Dangling",
}
NONEXISTENT_TITLES = [
    None,
    "",
    "Nowhere",
    "Cafe\u0301",
    "a\tb",
    " padded ",
    "Talk:",
    "User:Ann",
    ":x",
    "\\N",
]
LABELS = list(SOURCE_IDS)
LANGS = ["en", "en", "en", "ar", "ar", "fa", "zh-yue", "de"]

EXTERNAL_REFERERS = [
    None,
    "",
    "-",
    "no address",
    "android-app://app.example",
    "//en.encyclopedia.example/wiki/Café",
    "http://relay.example:port/",
    "file:///notes.html",
    "https://WWW.Seek.example/?q=a b",
    "https://www.seek.example/",
    "https://SÉEK.example",
    "http://[2001:db8::7]:8080/x",
    "https://a@b@c.example/",
    "https://de.m.encyclopedia.example/wiki/X",
    "https://fa.encyclopedia.example/?u=/wiki/X",
    "https://seek.example?u=https://en.encyclopedia.example/wiki/Café",
]
INTERNAL_REFERERS = [
    "https://{lang}.m.encyclopedia.example/wiki/{title}",
    " HTTP://guest@{lang}.encyclopedia.example:443/wiki/{title}?a=b#c",
    "https://{lang}.encyclopedia.example/x/wiki/{title}#top",
    "https://{lang}.encyclopedia.example/w/index.php?title=/wiki/{title}",
    "https://{lang}.encyclopedia.example.mirror.example/wiki/{title}",
    "https://{lang}.encyclopedia.example/wiki/{title}%FF",
    "https://{lang}.encyclopedia.example/wiki/{title}?a\nb",
]
PATHS = [
    None,
    "",
    "/Wiki/A",
    "/wiki%2FA",
    *[f"/wiki/{t}" for t in ("", "%", "%+1", "%FF", "%0A")],
]
TIMES = [
    datetime(2016, 12, 20),
    datetime(2016, 12, 31, 22),
    *[datetime(2017, 1, day) for day in (1, 1, 1, 15, 16, 25)],
    datetime(2017, 2, 1, 1),
    # This hour falls in the daylight saving time gap of the test time zone.
    datetime(2017, 3, 12, 2),
]
NON_HUMAN_OVERRIDES = [
    {"agent_type": "spider"},
    {"agent_type": None},
    {"is_pageview": None},
    {"webrequest_source": "upload"},
    {"normalized_host": None},
    {"normalized_host": {"project_class": "encyclopedia", "project": None}},
]

EDGE_CASE_COUNTS = [11, 10, 0, -5, None, 2**40]

LINES = [
    "A\tB\tlink\t11",
    "A\tB\tlink\t11",
    "",
    "prev\tcurr\ttype\tn",
    "prev\tcurr\ttype\tn",
    "\\N\t\\N\t\\N\t\\N",
    "\t\t\t",
    "\\N",
    '"open\ta\\Nb\t other \t007',
    "A\tB\tlink",
    "A\tB\tlink\t11\t",
    *[
        f"A\tB\tlink\t{n}"
        for n in ("-1", "+1", " 1", "1.0", "9" * 18, "1" * 19, "١٢", "1\u0085")
    ],
]

RUNS = [
    (1, "jan_en", "en", "2017-01-01", "2017-01-15", None, True),
    (2, "007", "zh-yue", "2017-01-01", "2017-01-31", -3, None),
    (3, "jan_en", "en", "2016-12-31", "2017-01-31", 3, False),
    (4, "jan_en", "en", "2017-01-31", "2017-01-01", None, False),
    (5, "quiet", "fa", "2018-01-01", "2018-01-01", 0, False),
    (6, "overlap", "en", "2017-01-01", "2017-01-01", None, False),
    (7, "Upper", "en", "2017-01-01", "2017-01-31", None, False),
    (8, "../up", "en", "2017-01-01", "2017-01-31", None, False),
    (9, "newline\n", "en", "2017-01-01", "2017-01-31", None, False),
    (10, None, "en", "2017-01-01", "2017-01-31", None, False),
    (11, "no_dumps", "de", "2017-01-01", "2017-01-31", None, False),
    (12, "short_day", "en", "2017-1-1", "2017-01-31", None, False),
    (13, "packed_day", "en", "20170101", "2017-01-31", None, False),
    (14, "no_such_day", "en", "2017-02-01", "2017-02-29", None, False),
    (15, "no_day", "en", None, "2017-01-31", None, False),
]


def make_edge_case_tables(seed=0):
    rng = random.Random(seed)
    return {
        **_make_dumps(rng),
        "webrequest": _log(rng),
        "past_releases": _make_archive(rng),
        "release_lines": [
            (table, f"part-{i % 2}", i // 2 + 1, line)
            for table in ("2016_04_en", "007", "odd name/=%")
            for i, line in enumerate(LINES)
        ],
        "job_runs": RUNS[::-1],
        "namespace_prefixes": [
            ("Special", -1),
            ("Talk", 1),
            ("User", 2),
            ("Marsh_Talk", 1),
        ],
    }


def _skewed_choice(rng, values):
    """Sample one of ``values`` with Zipf weights, so earlier values are more likely."""
    return rng.choices(values, [1 / (rank + 1) for rank in range(len(values))])[0]


def _title(rng):
    category = rng.choices(
        [ARTICLES, list(REDIRECTS), NONEXISTENT_TITLES, LABELS, LOW_TRAFFIC_PAGES],
        [24, 8, 3, 2, 1],
    )
    return _skewed_choice(rng, category[0])


def _make_dumps(rng):
    linkable = [*ARTICLES, *REDIRECTS, "Talk:Café"]
    editions = []
    for i, (lang, n_links) in enumerate(
        {"en": 150, "ar": 50, "fa": 0, "zh-yue": 30}.items()
    ):
        links = [
            (_skewed_choice(rng, linkable), rng.choice([*linkable, "Nowhere"]))
            for _ in range(n_links)
        ]
        editions.append(
            site(ARTICLES + LOW_TRAFFIC_PAGES, REDIRECTS, links, lang, 100 * i + 1)
        )
    inconsistent_rows = {
        "page_raw": [(90, 0, True, "Flagged_without_row", "en")],
        # Source pages: one not flagged as a redirect, one missing, and one from another edition.
        "redirect_raw": [
            (7, 0, "Café", "en"),
            (91, 0, "Café", "en"),
            (102, 0, "Café", "en"),
        ],
        "pagelinks_raw": [
            (91, 0, "Café", "en"),
            (101, 0, "Lonely", "en"),
            (1, 0, "Café", "xx"),
        ],
    }
    return union_tables(*editions, inconsistent_rows)


def _make_request(rng):
    lang = rng.choice(LANGS)
    referer_title = _title(rng) or ""
    url_title = rng.choice([referer_title, quote(referer_title, safe="+/")])
    internal_referer = rng.choice(INTERNAL_REFERERS).format(lang=lang, title=url_title)
    event_time = rng.choice(TIMES) + timedelta(
        milliseconds=rng.randrange(0, 7_200_000, 250)
    )
    overrides = {
        "referer_class": rng.choice(
            [
                None,
                "none",
                "internal",
                "external",
                SEARCH_REFERER_CLASS,
                SEARCH_REFERER_CLASS,
            ]
        )
    }
    if rng.random() < 0.1:
        overrides |= rng.choice(
            [*NON_HUMAN_OVERRIDES, {"pageview_info": None}, {"pageview_info": []}]
        )
    if rng.random() < 0.2:
        overrides["uri_path"] = rng.choice(PATHS)
    return make_request(
        _title(rng),
        rng.choices(
            [rng.choice(EXTERNAL_REFERERS), url(url_title, lang), internal_referer],
            [3, 4, 2],
        )[0],
        lang,
        ts=None if rng.random() < 0.03 else event_time,
        filed=event_time
        + timedelta(hours=rng.choices([0, 1, 26, -24], [40, 2, 2, 1])[0]),
        **overrides,
    )


def _log(rng):
    log = [_make_request(rng) for _ in range(6000)]
    log += rng.sample(log, 100)
    # Simulate skew: duplicates of a single request make up a third of all rows.
    log += [make_request("Front_Page", ts="2017-01-01 00:30")] * (len(log) // 2)
    rng.shuffle(log)
    return log


def _make_archive(rng):
    months_by_lang = {
        "en": ["2016-08", "2016-09", "2016-10", "2016-11"],
        "ar": ["2016-08", "2016-10"],
        "zh-yue": ["2016-09"],
        "de": ["2016-09", "2016-10"],
    }
    rows = [
        (
            month,
            lang,
            rng.choice([_title(rng), _title(rng), rng.choice(LABELS)]),
            _title(rng),
            _skewed_choice(rng, ["link", "other", "external", None, "redlink", ""]),
            (
                rng.randrange(11, 999)
                if rng.random() < 0.7
                else _skewed_choice(rng, EDGE_CASE_COUNTS)
            ),
        )
        for lang in months_by_lang
        for month in months_by_lang[lang]
        for _ in range(120 if lang == "en" else 30)
    ]
    isolated_component = [("2016-08", "en", "Isle_A", "Isle_B", "other", 12)]
    invalid_rows = [
        ("2016-08", "fa", None, None, None, None),
        ("2016-09", "fa", "a\nb", "c\r", "x", 0),
    ]
    return rows + rng.sample(rows, 30) + isolated_component + invalid_rows
