"""Tests for schema inference, flattening and rebuilding on synthetic documents, some deliberately malformed."""

import json
import random
from datetime import datetime

import pytest

from siltline import Table
from siltline.frames import union_with_type_widening
from siltline.functions.patching import REMOVE, SET, TRUNCATE, apply_edits
from siltline.jobs.flat import flat_spec, upsert_flattened
from siltline.operators import inference
from siltline.operators.envelopes import values_as_map, values_as_text
from siltline.operators.flatten import FlatLayout, flatten, flatten_nested
from siltline.operators.schema_paths import explode_schema_paths
from siltline.operators.updates import rebuild_documents
from tests.comparing import assert_rows, create_df, collect_rows


@pytest.fixture
def documents(spark):
    def create_documents_df(*values):
        json_strings = [
            json.dumps(value) if isinstance(value, dict) else value for value in values
        ]
        return create_df(spark, "ts bigint, values string", enumerate(json_strings))

    return create_documents_df


def test_inference_merges_types_across_documents(documents):
    df = documents(
        {
            "n": 1,
            "mixed": {"x": 1},
            "never": None,
            "list": [],
            "a.b`c": {"OBJECT<": True},
            "huge": 2**64,
        },
        {
            "n": 1.5,
            "N": 1,
            "mixed": 2,
            "list": [[1]],
            "hollow": {},
            "$date": 1,
            "é 1": "x",
            "1e5": 1,
        },
        '{"cut": ',
        None,
    )
    assert dict(collect_rows(explode_schema_paths(df, "values"))) == {
        **dict.fromkeys(["n", "huge"], "double"),
        **dict.fromkeys(["N", "list[][]", "$date", "1e5"], "bigint"),
        **dict.fromkeys(["mixed", "never", "é 1"], "string"),
        **dict.fromkeys(["list", "list[]"], "array"),
        **dict.fromkeys(["a.b`c", "hollow"], "struct"),
        "a.b`c.OBJECT<": "boolean",
    }
    types = {
        f.name: f.dataType.simpleString() for f in inference.infer_schema(df, "values")
    }
    assert (
        types.items()
        >= {
            "n": "double",
            "N": "bigint",
            "mixed": "string",
            "list": "array<array<bigint>>",
        }.items()
    )
    assert (
        types.items()
        >= {
            "a.b`c": "struct<OBJECT<:boolean>",
            "never": "void",
            "1e5": "bigint",
        }.items()
    )


def test_flatten_resolves_column_name_collisions(documents, tmp_path):
    df = documents(
        {"ts": "own", "Ts": 1, "a.b": 2, "_version": 3, "hollow": {}, "values": 4}, "[]"
    )
    flat_df = flatten(df, inference.infer_schema(df, "values"), FlatLayout(keep=["ts"]))
    flat_df.write.parquet(str(tmp_path / "flat"))
    columns = (
        "ts",
        "doc_doc_Ts",
        "doc_ts",
        "`a.b`",
        "doc__version",
        "hollow",
        "values",
    )
    assert_rows(flat_df, [(0, 1, "own", 2, 3, "{}", 4), (1, *[None] * 6)], *columns)


def test_incremental_loads_match_full_load_without_rewriting_files(
    spark, documents, tmp_path, database
):
    df = documents(
        {
            "discount": 2**53 + 1,
            "batch": 5,
            "Region": "stray",
            "fee": [{"id": 2**53 + 1}],
            "later": None,
        },
        {
            "discount": 1.5,
            "batch": 0.5,
            "region": "north",
            "fee": [{"id": 0.5}],
            "later": {"a": 1},
        },
        {"discount": "15%", "batch": "old"},
    ).selectExpr(
        "string(ts) AS oid",
        "date_from_unix_date(int(ts div 2)) AS ts_date",
        "ts",
        "values",
    )
    layout = FlatLayout()
    incremental, full = (
        Table(spark, flat_spec(f"{tmp_path}/{n}", f"{database}.{n}"))
        for n in ("parts", "whole")
    )
    upsert_flattened(df, full, layout)
    for batch in range(3):
        previous_files = set(incremental.read().inputFiles()) if batch else set()
        upsert_flattened(df.where(df["ts"] == batch), incremental, layout)

    expected = [
        ("9007199254740993", "5", None, "stray", [("9007199254740993",)], None),
        ("1.5", "0.5", "north", None, [("0.5",)], (1,)),
        ("15%", "old", None, None, None, None),
    ]
    for result_df in (
        full.read(),
        incremental.read(),
        spark.table(incremental.spec.name),
    ):
        assert_rows(
            result_df,
            expected,
            "discount",
            "batch",
            "region",
            "doc_Region",
            "fee",
            "later",
        )
    assert previous_files < set(incremental.read().inputFiles())


def test_map_round_trip_preserves_json_types(documents):
    fields = {
        "n": 7,
        "digits": "7",
        "flag": "true",
        "list": "[1]",
        "note": '[a] "b"\n',
        'a"b': {"x": [1.5, True]},
    }
    restored = dict(
        collect_rows(
            values_as_text(values_as_map(documents(fields, None, {}))), "ts", "values"
        )
    )
    assert [json.loads(restored[0]), restored[1], restored[2]] == [fields, None, "{}"]


def test_inference_does_not_modify_shared_session_config(spark, documents, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "set", lambda *setting: pytest.fail(f"{setting} was set")
    )
    assert inference.infer_schema(documents({"a": 1}, {"A": "x"}), "values").names == [
        "a",
        "A",
    ]


def test_flatten_keeps_passthrough_columns_when_documents_are_missing(documents):
    df = documents(None, "")
    assert_rows(
        flatten(df, inference.infer_schema(df, "values"), FlatLayout(keep=["ts"])),
        [(0,), (1,)],
    )


def test_extended_json_is_unwrapped_at_any_depth(documents):
    json_string = '{"$oid": "text"}'
    df = documents(
        {
            "_id": {"$oid": "a"},
            "pay": {"at": {"$date": 1000}, "sum": {"$numberLong": "5"}},
            "note": json_string,
        },
        {
            "_id": "b",
            "pay": {"at": {"$date": "1970-01-01T00:00:02Z"}},
            "log": [{"at": {"$date": 3000}}],
        },
    )
    ts1, ts2, ts3 = (datetime(1970, 1, 1, 0, 0, second) for second in (1, 2, 3))
    expected = [("a", ts1, 5, json_string, None), ("b", ts2, None, None, [(ts3,)])]
    assert_rows(
        flatten_nested(df, "values", ["ts"]),
        expected,
        "_id",
        "pay_at",
        "pay_sum",
        "note",
        "log",
    )


def test_flatten_preserves_nested_fields_despite_type_conflicts(documents):
    df = documents(
        {"a": {"b": {'it\'s "c"?': 1}}, "at": {"$date": 0}},
        {"a": {"b": "none"}, "at": 5},
        {"a": []},
        {},
        "[]",
    )
    expected = [
        (0, None, None, 1, datetime(1970, 1, 1), None),
        (1, None, "none", None, None, "5"),
    ]
    expected += [(2, "[]", None, None, None, None), (3, *[None] * 5)]
    assert_rows(
        flatten_nested(df, "values", ["ts"]),
        expected,
        "ts",
        "a",
        "a_b",
        "a_b_it_s__c__",
        "at",
        "doc_at",
    )


def test_union_widens_types_and_ignores_column_name_case(spark):
    left = create_df(spark, "size int, note string", [(1, "a")])
    right = create_df(spark, "SIZE string", [("XL",)])
    assert_rows(union_with_type_widening([left, right]), [("1", "a"), ("XL", None)])


@pytest.mark.parametrize("max_broadcast_ids", [0, inference.MAX_BROADCAST_IDS])
def test_heavily_duplicated_message_does_not_bias_sample(
    spark, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr(inference, "MAX_BROADCAST_IDS", max_broadcast_ids)
    messages = [(0, '{"copy": 1}')] * 3000 + [
        (seq, '{"single": null}') for seq in range(1, 6001)
    ]
    df = create_df(spark, "seq bigint, text string", messages)
    shares = dict(
        collect_rows(
            inference.estimate_field_shares(df, "text", "seq", 3000),
            "field",
            "estimated_share",
        )
    )
    assert shares == pytest.approx({"copy": 1 / 3, "single": 2 / 3}, abs=0.03)


def test_edits_pad_and_truncate_arrays_and_create_nested_fields():
    edits = [
        {"action": TRUNCATE, "path": "tags", "size": 1},
        {"action": SET, "path": "tags.2", "value": '"c"'},
        {"action": SET, "path": "new.inner", "value": "1"},
        {"action": SET, "path": "count.inner", "value": "1"},
        {"action": REMOVE, "path": "note"},
        {"action": REMOVE, "path": "absent.inner"},
    ]
    edited = apply_edits('{"tags": ["a", "b"], "note": "x", "count": 5}', edits)
    assert json.loads(edited) == {
        "tags": ["a", None, "c"],
        "count": 5,
        "new": {"inner": 1},
    }


def test_setting_large_array_index_pads_or_raises():
    tags = json.loads(
        apply_edits("{}", [{"action": SET, "path": "tags.1500001", "value": "1"}])
    )["tags"]
    assert tags == [None] * 1_500_001 + [1]
    with pytest.raises(ValueError, match="would pad an array"):
        apply_edits("{}", [{"action": SET, "path": "tags.99999999999", "value": "1"}])


def test_latest_edit_per_path_matches_applying_all_edits(spark, always_probe):
    choice = random.Random(11).choice
    initial_doc = json.dumps({"tags": ["x", "y"], "meta": {"a": 0}})
    expected = dict.fromkeys("abcdefghij", initial_doc)
    changes = [
        (seq, key, "c", initial_doc, (0, 0), None) for seq, key in enumerate(expected)
    ]
    for seq in range(10, 300):
        key = choice("aaaaabcdefghij")
        path, value = choice(
            [
                ("tags", [seq]),
                ("tags.0", seq),
                ("tags.3", seq),
                ("meta", {"b": seq}),
                ("meta.a", seq),
            ]
        )
        action, size = choice([SET, SET, REMOVE, TRUNCATE]), choice(range(3))
        edit = {
            "action": action,
            "path": path,
            "size": size,
            "value": json.dumps(value),
        }
        expected[key] = apply_edits(expected[key], [edit])
        payloads = {
            TRUNCATE: [(path, size)],
            SET: json.dumps({path: value}),
            REMOVE: [path],
        }
        update_description = tuple(
            payload if kind == action else None for kind, payload in payloads.items()
        )
        changes.append((seq, key, "u", None, (seq // 4, 0), update_description))

    schema = (
        "seq bigint, msg_key string, op string, after string, source struct<ts_ms: bigint, ord: int>, "
        "updateDescription struct<truncatedArrays: array<struct<field: string, size: int>>, "
        "updatedFields: string, removedFields: array<string>>"
    )
    rebuilt = collect_rows(
        rebuild_documents(create_df(spark, schema, changes + changes[::7]))
    )
    assert {key: json.loads(text) for key, text, _ in rebuilt} == {
        k: json.loads(text) for k, text in expected.items()
    }
    assert sum(update_count for *_, update_count in rebuilt) == 290
