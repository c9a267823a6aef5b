import pytest

from shopstar.plans import validation
from shopstar.sources.parquet import read_sources


def test_strict_mode_fails_on_violations(spark, odd):
    src = read_sources(spark, odd)
    with pytest.raises(validation.ValidationError):
        validation.validation_summary(src, strict=True)
    with pytest.raises(validation.ValidationError):
        validation.duplicate_key_report(src, strict=True)


def test_summary_has_every_table_and_check(spark, odd):
    rows = validation.validation_summary(read_sources(spark, odd)).collect()
    assert len(rows) == 36
    assert {r.check for r in rows} == set(validation.CHECKS)


def test_summary_counts_rows_and_reads_each_table_few_times(spark, odd):
    src = read_sources(spark, odd)
    summary = validation.validation_summary(src)
    got = {(r.table_name, r.check): r.violations for r in summary.collect()}
    copies = validation.duplicate_key_report(src).groupBy("table_name").sum("copies").collect()
    assert {t: n for (t, check), n in got.items() if check == "duplicate_key" and n} == dict(map(tuple, copies))
    # Nine tables, seven of them again for their references, with nine parents.
    assert summary._jdf.queryExecution().optimizedPlan().toString().count("Relation [") <= 25
