"""Table round trips: declared schema, exact values, and no silent replacement."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, normalise
from vitrine.schema import VARIANT_SCHEMA
from vitrine.session import new_work_path
from vitrine.sources.tables import read_variants, stage_table, table_path, write_variants


def test_variant_round_trip_and_no_replace(spark):
    source = read_variants(spark, table_path(data_dir("odd"), "stored_variants"))
    path = new_work_path(spark, "variants-test")
    back = write_variants(source, path)
    assert back.schema == VARIANT_SCHEMA
    assert sorted(map(normalise, back.collect()), key=repr) == sorted(map(normalise, source.collect()), key=repr)
    with pytest.raises(Exception):
        write_variants(source, path)
    assert write_variants(source.limit(3), path, replace=True).count() == 3


def test_stage_keeps_rows_and_refuses_overwrite(spark):
    df = spark.range(10).withColumnRenamed("id", "variant_id")
    path = new_work_path(spark, "stage-test")
    assert sorted(r[0] for r in stage_table(df, path).collect()) == list(range(10))
    with pytest.raises(Exception):
        stage_table(df, path)
