"""CSV files: write the labelled applications, read them back with inferred types."""

from pyspark.sql import functions as F

from credence.operators import prepare
from credence.sources import intake
from credence.sources.csv_files import read_csv_table, write_csv_table
from tests.conftest import data_dir, rows_of


def test_round_trip_infers_form_types(spark, tmp_path):
    apps = spark.read.parquet(f"{data_dir('sf0.01')}/loan_applications.parquet")
    table = apps.select(prepare.ID, *prepare.FORM_FIELDS, prepare.STATUS)
    path = str(tmp_path / "labelled")
    write_csv_table(table, path)
    back = read_csv_table(spark, path)
    types = {f.name: f.dataType.simpleString() for f in back.schema.fields}
    assert types == {f.name: f.dataType.simpleString() for f in table.schema.fields}
    assert rows_of(back.collect()) == rows_of(table.collect())


def test_explicit_schema_skips_inference(spark, tmp_path):
    path = str(tmp_path / "small")
    # Made-up rows, one with an empty field.
    df = spark.createDataFrame([("LP1", " Male", 5), ("LP2", None, None)], "Loan_ID string, Gender string, n int")
    write_csv_table(df, path)
    back = read_csv_table(spark, path, schema="Loan_ID string, Gender string, n long")
    assert back.schema["n"].dataType.simpleString() == "bigint"
    assert sorted(back.collect(), key=lambda r: r[0]) == [("LP1", " Male", 5), ("LP2", None, None)]
    assert back.where(F.col("Gender").isNull()).count() == 1


def test_fields_keep_unusual_line_ends(spark):
    """Lines made up for the test: only one carriage return at the end belongs to the line end."""
    lines = spark.createDataFrame([('a,"b\u2028c","d\u0085"\r',), ("a,b\r\r",)], "line string")
    fields = lines.select(intake.split_fields(intake.clean_line(F.col("line")))).collect()
    assert [r[0] for r in fields] == [["a", "b\u2028c", "d\u0085"], ["a", "b\r"]]
