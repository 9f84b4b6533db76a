"""Tests for validation of merge settings and inputs."""

from dataclasses import replace

import pytest

from dimhist import Duplicates, InputError, MergeSpec, RepeatedKeysError, merge
from dimhist.operators.checks import input_check_report
from tests.helpers import day, create_df
from tests.towns import DIMENSION_SCHEMA, SOURCE_SCHEMA, TOWNS_SPEC, make_source_row


def test_spec_parses_comma_separated_columns_with_whitespace():
    parsed_spec = MergeSpec(
        keys=" id ,region", tracked="town, note,", order_by=" edited "
    )

    assert parsed_spec == MergeSpec(
        keys=["id", "region"], tracked=["town", "note"], order_by="edited"
    )


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"keys": " , "}, "key columns is empty"),
        ({"tracked": []}, "tracked columns is empty"),
        ({"end": "VALID_FROM"}, "names of their own"),
        ({"flag": ""}, "names of their own"),
        ({"tracked": "town, is_current"}, "cannot be tracked"),
        ({"refreshed": "town"}, "cannot be refreshed"),
        ({"delete_marker": "town"}, "a column of its own"),
        ({"high_date": "9999-13-01"}, "cannot be read as a time"),
        ({"change_rule": "strict"}, "not a valid ChangeRule"),
    ],
)
def test_rejects_invalid_settings(settings, message):
    with pytest.raises(InputError, match=message):
        replace(TOWNS_SPEC, **settings)


@pytest.mark.parametrize("operator", [merge, input_check_report])
@pytest.mark.parametrize(
    ("target", "source", "message"),
    [
        (DIMENSION_SCHEMA, "id string, edited date", "source lacks the columns town"),
        (DIMENSION_SCHEMA, "id string, town string", "source lacks the columns edited"),
        (
            DIMENSION_SCHEMA.replace("town", "city"),
            SOURCE_SCHEMA,
            "target lacks the columns town",
        ),
        (
            DIMENSION_SCHEMA.replace("valid_to", "until"),
            SOURCE_SCHEMA,
            "target lacks the columns valid_to",
        ),
        (DIMENSION_SCHEMA.replace("boolean", "int"), SOURCE_SCHEMA, "is not boolean"),
        (
            DIMENSION_SCHEMA.replace("timestamp_ntz", "string"),
            SOURCE_SCHEMA,
            "is not a date or time",
        ),
        (
            DIMENSION_SCHEMA,
            "id string, town array<map<int,int>>, edited date",
            "cannot be compared",
        ),
    ],
)
def test_rejects_incompatible_schemas(spark, operator, target, source, message):
    with pytest.raises(InputError, match=message):
        operator(
            create_df(spark, target, []),
            create_df(spark, source, []),
            TOWNS_SPEC,
            day(1),
        )


@pytest.mark.parametrize(
    ("column", "settings", "message"),
    [
        ("__effect", {}, "cannot have a column named __effect"),
        ("`a.b`", {"keys": "a.b"}, "has a dot"),
        ("gone", {"delete_marker": "gone"}, "is not boolean"),
    ],
)
def test_rejects_invalid_column_names_and_types(spark, column, settings, message):
    target_df, source_df = (
        create_df(spark, f"{schema}, {column} string", [])
        for schema in (DIMENSION_SCHEMA, SOURCE_SCHEMA)
    )

    with pytest.raises(InputError, match=message):
        merge(target_df, source_df, replace(TOWNS_SPEC, **settings), day(1))


@pytest.mark.parametrize("duplicates", Duplicates)
def test_rejects_null_in_any_key_column(spark, duplicates):
    spec = replace(TOWNS_SPEC, keys="id, note", duplicates=duplicates)
    source_df = create_df(
        spark,
        SOURCE_SCHEMA,
        [make_source_row("a", "Ayr", note="x"), make_source_row("b", "Ayr", note=None)],
    )

    with pytest.raises(InputError, match="nulls in the key columns"):
        merge(create_df(spark, DIMENSION_SCHEMA, []), source_df, spec, day(1))


def test_strict_merge_rejects_exact_duplicates(spark):
    spec = replace(TOWNS_SPEC, duplicates=Duplicates.REFUSE)
    source_df = create_df(
        spark,
        SOURCE_SCHEMA,
        [
            make_source_row("a", "Ayr"),
            make_source_row("a", "Ayr"),
            make_source_row("A", "Ayr"),
        ],
    )

    with pytest.raises(RepeatedKeysError, match="for 1 of its keys"):
        merge(create_df(spark, DIMENSION_SCHEMA, []), source_df, spec, day(1))
