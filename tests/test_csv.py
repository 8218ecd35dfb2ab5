from decimal import Decimal

from rentwise.functions import codec
from rentwise.sources import csv as csv_io
from rentwise.sources import lake


def test_quoted_field_stays_one_value(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # made-up film rows: a description with a comma, doubled quotes and a newline
    (folder / "film.csv").write_text(
        "film_id,title,description,rental_rate,last_update\n"
        '1,"ALPHA, THE","He said ""hi""\nand left",2.99,2024-01-01 00:00:00.000000\n'
        "2,BRAVO,,2.999,2024-01-01 00:00:00\n",
        encoding="utf-8",
    )
    typed = csv_io.load_csv(spark, str(folder / "film.csv"), "film").orderBy("film_id").collect()
    assert typed[0]["title"] == "ALPHA, THE"
    assert typed[0]["description"] == 'He said "hi"\nand left'
    assert typed[0]["rental_rate"] == Decimal("2.99") and typed[0]["_reject"] is None
    assert typed[1]["description"] is None and typed[1]["_reject"] == "cast"


def test_bulk_load_keeps_rejects_with_raw_text(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "rental.csv").write_text(
        "rental_id,rental_date,inventory_id,customer_id,return_date,staff_id,last_update\n"
        "1,2024-01-01 10:00:00.123456,5,7,,1,2024-01-01 10:00:00\n"
        "x,2024-01-01 10:00:00,5,7,,1,2024-01-01 10:00:00\n",
        encoding="utf-8",
    )
    out = csv_io.bulk_load(spark, str(folder / "rental.csv"), "rental", str(tmp_path / "lake"), str(tmp_path / "q"))
    assert [r.rental_id for r in out.collect()] == [1]
    rejected = spark.read.parquet(str(tmp_path / "q")).collect()
    assert len(rejected) == 1 and '"rental_id":"x"' in rejected[0].raw


def test_raw_text_is_kept_for_rejected_rows_only(spark, tmp_path):
    (tmp_path / "actor.csv").write_text(
        "actor_id,first_name,last_name,last_update\n1,A,B,2024-01-01 00:00:00\nx,A,B,2024-01-01 00:00:00\n", encoding="utf-8"
    )
    typed = {r["actor_id"]: r for r in csv_io.load_csv(spark, str(tmp_path / "actor.csv"), "actor").collect()}
    assert typed[1]["raw"] is None and typed[1]["_reject"] is None
    assert '"actor_id":"x"' in typed[None]["raw"]


def test_publish_csv_as_topic_records(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "category.csv").write_text("category_id,name,last_update\n1,Action,2024-01-01 00:00:00\n2,,\n", encoding="utf-8")
    csv_io.publish_csv(spark, str(folder), str(tmp_path / "log"), ["category"])
    log = spark.read.parquet(str(tmp_path / "log"))
    decoded = codec.decode(log, "category").orderBy("category_id").collect()
    assert [(r.category_id, r.name, r._reject) for r in decoded] == [(1, "Action", None), (2, None, None)]


def test_missing_csv_is_an_error(spark, tmp_path):
    import pytest

    with pytest.raises(FileNotFoundError):
        csv_io.publish_csv(spark, str(tmp_path), str(tmp_path / "log"), ["actor"])
    assert lake.path_exists(spark, str(tmp_path / "log")) is False
