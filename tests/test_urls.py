"""Fuzz tests comparing referrer parsing and percent-decoding with Python's standard library."""

import random
import re
from urllib.parse import unquote_plus, unquote_to_bytes

from pyspark.sql.functions import col

from navflow.functions.urls import URL_PATTERN, form_decode, percent_decode
from navflow.operators.pageviews import classify_referer
from navflow.sources.small_tables import create_small_dataframe

MALFORMED_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")

URL_PARTS = [
    ["", "", "", " ", "x"],
    [
        "https://",
        "https://",
        "https://",
        "HTTP://",
        "ftp://",
        "file://",
        "app://",
        "//",
        "https:/",
    ],
    ["", "", "", "guest@", "a:b@", "a@b@"],
    ["en.encyclopedia.example"] * 3
    + [
        "en.m.encyclopedia.example",
        "ar.encyclopedia.example",
        "enxencyclopedia.example",
    ]
    + ["en.encyclopedia.example.org", "seek.example", "[::1]", "[a/b]", "[a", ""],
    ["", "", "", ":80", ":", ":x"],
    [
        "/wiki/",
        "/wiki/",
        "/wiki/",
        "/x/wiki/",
        "/wiki",
        "/",
        "",
        "?u=/wiki/",
        "/é/wiki/",
    ],
    [
        "Ash",
        "X",
        "",
        "é",
        "\N{GRINNING FACE}",
        "A/wiki/B",
        "A B",
        "a:b@c",
        "%C3%A9",
        "A\nB",
        "A\r",
    ],
    ["", "", "", "?a=b", "#c?d", "?a\nb", "?a\u2028b", "#/wiki/Oak"],
]


def classify(referer):
    match = re.match(URL_PATTERN, referer, re.ASCII)
    if not match:
        return "other-empty", None
    host = match[1]
    title = (match[2] or "").partition("/wiki/")[2]
    is_same_edition = host in ("en.encyclopedia.example", "en.m.encyclopedia.example")
    return title if is_same_edition and len(title) > 1 else "other-external", host


def decode_or_keep(text):
    try:
        return (
            text if MALFORMED_ESCAPE.search(text) else unquote_to_bytes(text).decode()
        )
    except UnicodeDecodeError:
        return text


def test_referer_classification_matches_python_regex(spark):
    rng = random.Random(0)
    referers = {"".join(map(rng.choice, URL_PARTS)) for _ in range(30_000)}
    views = create_small_dataframe(
        spark,
        [("en", referer, "external") for referer in referers],
        "lang string, referer string, referer_class string",
    )
    for view in classify_referer(views).collect():
        expected_prev, expected_host = classify(view.referer)
        assert view.prev == expected_prev, view.referer
        assert expected_host is None or view.referer_host == expected_host, view.referer


def test_decoding_matches_urllib(spark):
    rng = random.Random(0)
    tokens = [
        *[
            "a",
            "é",
            "+",
            " ",
            "%",
            "%2",
            "%+1",
            "%-0",
            "%zz",
            "%20",
            "%2B",
            "%25",
            "%2f",
            "%00",
        ],
        *["%C3", "%a9", "%C3%A9", "%F0%9F%98%80", "%ED%A0%80", "%C0%AF", "%FF"],
        *["%EF%BF%BD", "%ef%bf%bd", "\N{REPLACEMENT CHARACTER}"],
    ]
    texts = {("".join(rng.choices(tokens, k=rng.randrange(4))),) for _ in range(10_000)}
    decoded = create_small_dataframe(spark, texts, "text string").select(
        "text", percent_decode(col("text")), form_decode(col("text"))
    )
    for text, percent_decoded, form_decoded in decoded.collect():
        assert percent_decoded == decode_or_keep(text), text
        if MALFORMED_ESCAPE.search(text):
            assert form_decoded is None, text
        else:
            # Decoders differ in how many replacement characters they emit for an invalid byte sequence.
            assert re.split("\ufffd+", form_decoded) == re.split(
                "\ufffd+", unquote_plus(text)
            ), text
