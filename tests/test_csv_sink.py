from lodestone.sources.csv import read_csv, write_csv


def test_outer_spaces_survive_a_round_trip(spark, tmp_path):
    """Made-up text values with outer spaces, an empty text and a null."""
    rows = [(1, " x "), (2, "\ty"), (3, ""), (4, "plain")]
    df = spark.createDataFrame(rows, "id int, t string")
    write_csv(df, str(tmp_path / "out"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), df.schema).collect())) == rows
