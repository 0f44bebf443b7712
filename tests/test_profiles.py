"""Profiles and first examples of the raw inputs, against a pandas brute force."""

import json

import pandas as pd
import pyarrow.parquet as pq

from ludoscope import jobs

TABLES = ["game_catalog", "user_reviews", "user_libraries"]


def test_profile_columns(spark, data_root):
    folder = f"{data_root}/odd"
    got = {(r.table_name, r.column_name): r for r in jobs.profile_columns(spark, folder).collect()}
    for table in TABLES:
        pdf = pd.read_parquet(f"{folder}/{table}.parquet")
        for col in pdf.columns:
            r = got[(table, col)]
            assert r.row_count == len(pdf)
            assert r.non_null == int(pdf[col].notna().sum()), (table, col)
            numeric = pd.api.types.is_numeric_dtype(pdf[col]) and not pd.api.types.is_bool_dtype(pdf[col])
            assert r.kind == ("numeric" if numeric else "categorical")
    assert got[("user_libraries", "items_count")].data_type == "bigint"
    assert got[("game_catalog", "genres")].data_type == "array<string>"
    assert got[("user_reviews", "reviews")].data_type.startswith("array<struct<funny:string,")


def _as_plain(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return [_as_plain(x) for x in v]
    if isinstance(v, dict):
        return {k: _as_plain(x) for k, x in v.items()}
    return v


def test_first_examples(spark, data_root):
    folder = f"{data_root}/odd"
    got = {(r.table_name, r.column_name): r.example for r in jobs.first_examples(spark, folder).collect()}
    for table in TABLES:
        rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        rows.sort(key=lambda r: r["line_no"])
        for col in rows[0]:
            if col == "line_no":
                continue
            first = next((r[col] for r in rows if r[col] is not None), None)
            if first is None:
                assert (table, col) not in got
                continue
            text = got[(table, col)]
            if isinstance(first, (list, dict)):
                assert json.loads(text) == _as_plain(first), (table, col)
            elif isinstance(first, bool):
                assert text == ("true" if first else "false")
            else:
                assert text == str(first), (table, col)


def test_genre_indicator_matrix_matches_long_counts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    wide = jobs.genre_indicator_matrix(spark, folder)
    long = {(r.item_id, r.genre): r.n for r in jobs.genre_label_counts(spark, folder).collect()}
    labels = [c for c in wide.columns if c != "item_id"]
    assert len(set(c.lower() for c in labels)) == len(labels)
    with_genres = {item for item, _ in long}
    for r in wide.collect():
        for c in labels:
            if r.item_id in with_genres:
                assert r[c] == long.get((r.item_id, c.split("__")[0]), 0)
            else:
                assert r[c] is None
