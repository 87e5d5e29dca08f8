"""The crew-need model: learns a planted signal, and stays calibrated on the archive."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from nightwatch.plans.model import fit_and_score, incident_features
from nightwatch.plans.archive import Archive
from nightwatch.plans import model
from tests.conftest import data_dir


def test_learns_planted_signal(spark):
    """Made-up incidents: objects of category 1 always get a crew, others never."""
    rnd = random.Random(1)
    base = dt.datetime(2018, 1, 1)
    alarms, objects = [], []
    for k in range(40):
        objects.append((f"obj{k:02d}", k % 2, 1, "Квартира" if k % 2 else "Объект"))
    for i in range(4000):
        obj = rnd.randrange(40)
        created = base + dt.timedelta(minutes=37 * i)
        sent = created + dt.timedelta(minutes=3) if obj % 2 else None
        alarms.append((i, f"obj{obj:02d}", created, sent, 201801))
    al = spark.createDataFrame(alarms, "alarm_id long, object_id_anon string, created timestamp_ntz, "
                                       "dispatched_at timestamp_ntz, yyyymm int")
    objs = spark.createDataFrame(objects, "object_id_anon string, kateg_code smallint, guard_code smallint, kateg_name string")
    links = spark.createDataFrame([], "alarm_id long, event_id long")
    events = spark.createDataFrame([], "event_id long, dttm timestamp_ntz, mess_low smallint")
    types = spark.createDataFrame([], "mess_low smallint, category_id smallint, is_alarm boolean")
    scored_df = fit_and_score(incident_features(al, objs, links, events, types))
    scored = scored_df.collect()
    assert len(scored) > 500
    quality = model.evaluate(scored_df).first()
    assert quality.auc > 0.98 and quality.log_loss < quality.baseline_log_loss
    accuracy = sum(r.predicted_need == r.needs_crew for r in scored) / len(scored)
    assert accuracy > 0.98


@pytest.mark.parametrize("minutes,learned", [(-1, True), (1, False)])
def test_learns_from_event_codes_up_to_the_incident_only(spark, minutes, learned):
    """Made-up incidents: those with an event of code 77, category 200, get a crew."""
    rnd = random.Random(6)
    base = dt.datetime(2018, 1, 1)
    alarms, links, events = [], [], []
    for i in range(3000):
        created, code = base + dt.timedelta(minutes=41 * i), rnd.choice([5, 77])
        alarms.append((i, "obj", created, created if code == 77 else None, 201801))
        links.append((i, i + 10_000))
        events.append((i + 10_000, created + dt.timedelta(minutes=minutes), code))
    al = spark.createDataFrame(alarms, "alarm_id long, object_id_anon string, created timestamp_ntz, "
                                       "dispatched_at timestamp_ntz, yyyymm int")
    objs = spark.createDataFrame([("obj", 1, 1, "Объект")],
                                 "object_id_anon string, kateg_code smallint, guard_code smallint, kateg_name string")
    types = spark.createDataFrame([(77, 200, True), (5, 1, True)], "mess_low smallint, category_id smallint, is_alarm boolean")
    scored = fit_and_score(incident_features(
        al, objs, spark.createDataFrame(links, "alarm_id long, event_id long"),
        spark.createDataFrame(events, "event_id long, dttm timestamp_ntz, mess_low smallint"), types))
    auc = model.evaluate(scored).first().auc
    assert auc > 0.98 if learned else auc < 0.6


def test_archive_predictions_are_calibrated(spark):
    scored = model.dispatch_need_model(spark, data_dir("sf0.01"))
    quality = model.evaluate(scored).first()
    # dispatch is random in the archive: no worse than the base rate by more than a little
    assert quality.log_loss < quality.baseline_log_loss * 1.1
    out = scored.collect()
    assert out and all(0.0 <= r.crew_probability <= 1.0 for r in out)
    rate = sum(r.needs_crew for r in out) / len(out)
    mean_p = sum(r.crew_probability for r in out) / len(out)
    assert abs(mean_p - rate) < 0.03
    held_out = {r.alarm_id for r in out}
    assert len(held_out) == len(out)
    assert Archive(spark, data_dir("sf0.01")).raw_alarms.where(F.col("alarm_id").isin(list(held_out)[:50])).count() == 50
