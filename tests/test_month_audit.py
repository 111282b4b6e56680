"""Tests for the audit report on a month's imported data and results."""

from navflow.audits.month import REQUIRED_REPORT_ITEMS, audit_month
from navflow.cli import main
from tests.support import SEARCH_REFERER_CLASS, requests, rows, site, union_tables, url

N_STANDING = sum(map(len, REQUIRED_REPORT_ITEMS.values()))


def test_audit_reports_all_findings_and_rerun_overwrites_them(make_inputs, warehouse):
    # Birch redirects without being flagged, and a redirect from a nonexistent page is duplicated.
    redirects = [(2, 0, "Ash", "en"), (9, 0, "Ash", "en"), (9, 0, "Ash", "en")]
    inputs = make_inputs(
        **union_tables(
            site(["Ash", "Birch", "Marsh_Talk:Live", "\\N"]),
            {"redirect_raw": redirects},
        ),
        webrequest=[
            *requests(
                11,
                "Marsh_Talk:Live",
                "https://search.example/",
                referer_class=SEARCH_REFERER_CLASS,
            ),
            *requests(12, "Ash", url("Birch")),
            *requests(12, "\\N", url("Ash")),
        ],
    )
    report = audit_month(inputs, warehouse, "2017-01", ["en", "fa"])
    assert report.count() == 2 * N_STANDING + 2
    assert rows(report.filter("n_rows > 0 OR amount > 0").drop("lang")) == [
        ("keys", "page_raw", None, None, 4, 4),
        ("keys", "redirect", None, None, 1, 1),
        ("keys", "redirect_raw", None, None, 3, 2),
        ("namespace_leak", "Talk:", None, None, 1, 11),
        ("redirect_leak", "prev", None, None, 1, 12),
        ("source", "other-search", None, None, 1, 11),
        ("top_other", "1", "Ash", "\\N", 1, 12),
        ("top_other", "2", "Birch", "Ash", 1, 12),
        ("total", "all", None, None, 3, 35),
        ("type", "external", None, None, 1, 11),
        ("type", "other", None, None, 2, 24),
    ]

    command = "audit --month 2017-01 --langs fa"
    assert (
        main([*command.split(), "--data", inputs.folder, "--warehouse", warehouse.root])
        == 0
    )
    saved_report = warehouse.spark.table("audit_2017_01")
    assert (
        rows(saved_report.select("lang", "n_rows", "amount"))
        == [("fa", 0, 0)] * N_STANDING
    )
