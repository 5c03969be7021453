"""Tests for strict JSON parsing and HTML unescaping. The crafted payloads are synthetic test data."""

from cellreach.functions.text import parse_strict_json, unescape_html
from tests.support import rows


def test_strict_json_rejects_bodies_that_escape_the_wrapper(spark):
    bodies = [
        '{"n":1}',
        '{"n":1}],"whole":true} junk',
        '{"n":1}],"seal":0} junk',
        '{"n":1},{"n":2}',
    ]
    df = spark.createDataFrame(enumerate(bodies), "id int, body string")
    parsed_df = df.select(
        "id", parse_strict_json(df.body, "struct<n: int>")["n"].alias("n")
    )
    assert [n for _, n in rows(parsed_df)] == [1, None, None, None]


def test_unescape_html_decodes_entities_and_preserves_other_text(spark):
    df = spark.createDataFrame(
        enumerate(["Pe&ntilde;a &#38; co", "plain", "", None]), "id int, text string"
    )
    assert [text for _, text in rows(df.select("id", unescape_html(df.text)))] == [
        "Peña & co",
        "plain",
        "",
        None,
    ]
