from pyspark.sql import functions as F

from tabloom.functions.labels import normalise_label
from tabloom.sources import staging


def test_inferred_subscriber_types(spark, tmp_path, sf001):
    src = spark.read.parquet(f"{sf001}/subscribers.parquet")
    csv = str(tmp_path / "subs")
    src.write.options(escape='"', ignoreLeadingWhiteSpace="false",
                      ignoreTrailingWhiteSpace="false", header=True).csv(csv)
    staged = staging.ingest_subscribers(spark, csv, str(tmp_path / "staged"))
    assert [f.dataType.simpleString() for f in staged.schema.fields] == [
        f.dataType.simpleString() for f in src.schema.fields]
    assert staged.where(F.col("plan") == " Plus").count() == src.where(
        F.col("plan") == " Plus").count()
    assert staged.count() == src.count()
    assert staged.where(F.isnan("voice_minutes")).count() == src.where(
        F.isnan("voice_minutes")).count()


def test_labels_lose_all_white_space_around_them(spark):
    df = spark.createDataFrame([("\t Albiflora \r\n",)], "species string")
    assert df.select(normalise_label("species").alias("s")).first().s == "albiflora"
