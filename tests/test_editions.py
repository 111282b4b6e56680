"""Tests for combining dumps from editions with overlapping page ids."""

import pytest

from navflow.cli import main
from navflow.plans.editions import (
    IDS_PER_EDITION,
    check_no_id_collisions,
    combine_edition_dumps,
)
from navflow.schemas import IntegrityError
from navflow.sources.small_tables import create_small_dataframe
from tests.support import rows, site, union_tables

AR, EN = IDS_PER_EDITION, 2 * IDS_PER_EDITION


@pytest.fixture(scope="module")
def english(make_inputs):
    tables = site(
        ["Ash", "Talk:Ash"], [("Old", "Ash")], [("Ash", "Old"), ("Ash", "Old")]
    )
    return make_inputs(
        **union_tables(tables, {"pagelinks_raw": [(9, 0, "Gone", "en")]})
    )


@pytest.fixture(scope="module")
def arabic(make_inputs):
    return make_inputs(**site(["Birch", "Ash"], links=[("Ash", "Birch")], lang="ar"))


def test_combining_dumps_changes_only_ids(english, arabic, warehouse, as_if_large):
    assert rows(combine_edition_dumps([english.dumps, arabic.dumps], warehouse)) == [
        ("ar", 1, AR + 1, 0, "Birch", None, 0),
        ("ar", 2, AR + 2, 0, "Ash", None, 1),
        ("en", 1, EN + 1, 0, "Ash", None, 2),
        ("en", 2, EN + 2, 1, "Ash", None, 0),
        ("en", 3, EN + 3, 0, "Old", "Ash", 0),
        ("en", 9, EN + 9, None, None, None, 1),
    ]
    assert rows(warehouse.spark.table("redirect_raw")) == [(EN + 3, 0, "Ash", "en")]


def test_reimport_overwrites_tables(english, arabic, warehouse):
    command = ["combine-dumps", "--warehouse", warehouse.root, "--dumps", arabic.folder]
    main([*command, english.folder])
    assert ("en", 9, EN + 9) in rows(warehouse.spark.table("page_id_map"))
    main(command)
    assert rows(warehouse.spark.table("page_id_map")) == [
        ("ar", 1, AR + 1),
        ("ar", 2, AR + 2),
    ]
    assert rows(warehouse.spark.table("pagelinks_raw")) == [(AR + 2, 0, "Birch", "ar")]


@pytest.mark.parametrize(
    ("page_id", "lang"), [(-1, "en"), (IDS_PER_EDITION, "en"), (None, "en"), (1, None)]
)
def test_import_fails_on_invalid_page_id_or_null_lang(
    make_inputs, warehouse, page_id, lang
):
    dumps = make_inputs(pagelinks_raw=[(page_id, 0, "Ash", lang)]).dumps
    with pytest.raises(IntegrityError, match=f"1 rows of {lang!r}"):
        combine_edition_dumps([dumps], warehouse)
    assert not warehouse.has_table("page_raw")


def test_id_collision_error_reports_id_and_editions(spark):
    id_map = create_small_dataframe(
        spark, [("ar", 7), ("en", 7), ("en", 8)], "lang string, global_id bigint"
    )
    with pytest.raises(IntegrityError, match="the id 7 belongs to both 'ar' and 'en'"):
        check_no_id_collisions(id_map)
