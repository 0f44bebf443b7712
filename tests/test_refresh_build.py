"""Merging a later export into all tables, against building them from all records."""

import os
from collections import Counter

import pytest

from ludoscope import jobs
from ludoscope.plans import batch
from tests.helpers import rows_of


def contents(store):
    return {name: Counter(rows_of(store.read(name).select(*sorted(store.read(name).columns)), 9))
            for name in batch.BUILD_TABLES}


def test_only_rewritten_tables_are_compared_row_by_row(spark, data_root, scratch, monkeypatch):
    compared, changes = [], batch._changes
    monkeypatch.setattr(batch, "_changes", lambda name, *tables: compared.append(name) or changes(name, *tables))
    jobs.refresh_build(spark, os.path.join(data_root, "sf0.001"), f"{scratch}/store")
    assert compared and not {"games", "item_labels", "reviews", "ownership"} & set(compared)
