"""Keep the click model fresh: retrain it with the newest full day, and serve the new
one only if it does better on the day after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.hours import is_valid_hour
from tabloom.operators.metrics import exact_auc
from tabloom.operators.models import data_version, is_current, model_location, save_model
from tabloom.plans.click_model import fit_click_model, score
from tabloom.plans.clicks import LABEL, chosen_feature_names, impressions
from tabloom.session import work_path


def refresh(df: DataFrame, path: str) -> DataFrame:
    """Compare the model of all days before the last two with that of all before the last.

    Both choose their features and codes on their own days, and score the last day.
    The one with the higher AUC serves, the current one on a tie.  It is saved with
    its featuriser at ``path``, unless the model there was trained on the same days.
    Fewer than three days with a valid hour raise a ``ValueError``.
    """
    valid, day = df.where(is_valid_hour("hour")), F.floor(F.col("hour") / 100)
    days = sorted(r["day"] for r in valid.select(day.alias("day")).distinct().collect())
    if len(days) < 3:
        raise ValueError(f"a comparison takes three serving days, not {len(days)}")
    last = valid.where(day == days[-1])
    models, rows = {}, []
    for name, until in (("current", days[-2]), ("refreshed", days[-1])):
        train = valid.where(day < until)
        models[name] = fit_click_model(train, chosen_feature_names(train)), until
        result = exact_auc(score(models[name][0], last), "p_click", LABEL).first()
        rows.append((name, train.count(), result["rows"], result["auc"]))
    better = rows[0][3] is not None and rows[1][3] > rows[0][3]
    serving = "refreshed" if better else "current"
    model, until = models[serving]
    version = f"{data_version(df)}, days before {until}"
    if not is_current(df.sparkSession, path, version):
        save_model(model, path, version)
    return df.sparkSession.createDataFrame(
        [(*row, row[0] == serving) for row in rows],
        "model string, train_rows bigint, test_rows bigint, auc double, serving boolean")


def click_model_refresh(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Refresh the click model that belongs to these tables, or the one at ``model_path``."""
    return refresh(impressions(spark, tables_dir), model_path or model_location(
        work_path(spark, "models"), tables_dir, "click_serving"))
