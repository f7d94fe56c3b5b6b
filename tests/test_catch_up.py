"""Changed months, stored totals and stopped refreshes."""

import random
from datetime import datetime

import pytest

from medallion.operators import metrics
from medallion.operators.conform import conform
from medallion.plans import loads, resume, totals
from tests.conftest import EDGE_TRIPS, landing_rows
from tests.test_loads import trips
from tests.test_versions import rows

NAN = float("nan")


@pytest.fixture
def first(spark):
    return landing_rows(spark, trips("2023-01", 3) + trips("2023-05", 4) + trips("2022-05", 2))


def test_catch_up_after_a_stop_between_the_layers(spark, lake, first):
    loads.refresh_changed(spark, lake, [first])
    june = landing_rows(spark, trips("2023-06", 4))
    loads.period_reload(spark, lake, [june], ["2023-06"])  # stopped here: silver doesn't know June yet
    found = loads.refresh_changed(spark, lake, [first, june]).collect()
    assert [(r.month, r.status, r.silver_rows) for r in found][-1] == (6, "unchanged", 4)
    assert spark.table(lake.monthly_view).where("des_mes = 6").count() == 1


def _same_metric(found, want):
    def figures(df):
        return [tuple("nan" if v != v else round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]

    assert found.dtypes == want.dtypes and figures(found) == figures(want)


def test_stored_totals_answer_the_gold_metrics(spark, lake):
    landing = landing_rows(spark, [*EDGE_TRIPS, *trips("2023-01", 1, amount=NAN, hour=3)])
    loads.full_load(spark, lake, [landing])
    silver = loads.silver_rebuild(spark, lake)
    stored = totals.rebuild_totals(spark, lake)
    _same_metric(totals.monthly_average(stored), metrics.monthly_average(silver, by_import=True))
    _same_metric(totals.hourly_passengers(stored), metrics.hourly_passengers(silver, by_import=True))

    loads.period_reload(spark, lake, [landing_rows(spark, trips("2023-01", 2))], ["2023-01"])
    silver = loads.silver_refresh_periods(spark, lake, ["2023-01"])
    for _ in range(2):
        stored = totals.refresh_totals(spark, lake, ["2023-01"])
        _same_metric(totals.monthly_average(stored), metrics.monthly_average(silver, by_import=True))
        assert rows(stored) == rows(totals.hourly_totals(silver))
    assert {r.num_horas for r in stored.where("month = 1").collect()} == {10}
    assert totals.monthly_average(stored).first().val_media_total_mes == 10.0


def test_renewed_totals_read_only_their_periods(spark, lake, first, monkeypatch):
    loads.full_load(spark, lake, [first])
    loads.silver_rebuild(spark, lake)
    totals.rebuild_totals(spark, lake)
    read = []
    monkeypatch.setattr(
        totals, "hourly_totals", lambda silver, work=totals.hourly_totals: read.append(silver) or work(silver)
    )
    totals.refresh_totals(spark, lake, ["2023-01"])
    plan = spark._jvm.PythonSQLUtils.explainString(read[0]._jdf.queryExecution(), "formatted")
    assert "PartitionFilters" in plan and "= 2023)" in plan and "= 1)" in plan


@pytest.mark.parametrize("stops", [(1,), (1, 2), (0, 0, 3)])
def test_a_stopped_refresh_goes_on(spark, lake, first, stops):
    corrected = landing_rows(spark, trips("2023-01", 1, amount=50.0))
    ran = []

    def stages(stop=None):
        def watched(at, stage):
            def run():
                if at == stop:
                    raise InterruptedError
                ran.append(at)
                return stage.run()

            return resume.Stage(stage.name, run)

        plain = resume.refresh_stages(spark, lake, [first], [corrected], ["2023-01"])
        return [watched(at, s) for at, s in enumerate(plain)]

    for stop in stops:
        with pytest.raises(InterruptedError):
            resume.run_stages(spark, lake, stages(stop))
    done = resume.run_stages(spark, lake, stages()).collect()
    assert ran == [0, 1, 2, 3]
    finished_in = [1 + sum(at >= stop for stop in stops) for at in range(4)]
    assert [(r.ordinal, r.attempt, r.rows) for r in done] == list(zip([1, 2, 3, 4], finished_in, [9, 7, 7, 3]))
    assert all(r.finished_at >= r.started_at for r in done)
    assert rows(spark.table(lake.silver).select("month", "total_amount")) == sorted(
        [(5, 10.0)] * 6 + [(1, 50.0)], key=str
    )
    # a complete refresh isn't continued: the next one runs every stage
    resume.run_stages(spark, lake, stages())
    assert ran == [0, 1, 2, 3] * 2


def test_times_are_kept_as_given(spark, lake):
    before = datetime.now().replace(microsecond=0)
    found = resume.run_stages(spark, lake, [resume.Stage("one", lambda: [spark.range(2)])]).first()
    assert found.rows == 2 and found.started_at >= before
