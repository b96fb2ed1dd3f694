"""Materialised tables: typed log by year, current table, corrections applied twice."""

from emberlens.plans import operations, store


def test_store_and_correct(spark, sf0001, tmp_path):
    typed = str(tmp_path / "typed")
    store.store_typed_calls(spark, sf0001, typed)
    assert spark.read.parquet(typed).count() == spark.read.parquet(f"{sf0001}/fire_calls.parquet").count()

    current = str(tmp_path / "current")
    store.store_current_calls(spark, sf0001, current)
    once = store.apply_corrections(spark, current, sf0001, str(tmp_path / "v1"))
    twice = store.apply_corrections(spark, str(tmp_path / "v1"), sf0001, str(tmp_path / "v2"))
    cols = once.columns
    a, b = once.select(*cols), twice.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    direct = operations.call_corrections_merge(spark, sf0001).select(*cols)
    assert a.exceptAll(direct).count() == 0 and direct.exceptAll(a).count() == 0
