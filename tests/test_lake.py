from rentwise import registry
from rentwise.sources import lake


def test_catalog_tables_from_registry(spark, tmp_path):
    names = lake.create_catalog_tables(spark, "rental_lake", str(tmp_path))
    assert names == list(registry.TOPICS)
    for name in names:
        assert spark.table(f"rental_lake.{name}").schema == registry.table(name).schema
    # a second call leaves the tables as they are
    lake.create_catalog_tables(spark, "rental_lake", str(tmp_path))


def test_missing_table_reads_empty(spark, tmp_path):
    df = lake.read_table(spark, str(tmp_path), "film")
    assert df.count() == 0 and df.schema == registry.table("film").schema


def test_jdbc_tables_name_their_database():
    from rentwise.sources.jdbc import JdbcTable

    pg = JdbcTable.postgres("db", "rentals", "rental", "u", "p", schema="lake")
    assert pg.url == "jdbc:postgresql://db:5432/rentals" and pg.table == "lake.rental"
    assert pg.properties["driver"] == "org.postgresql.Driver"
    my = JdbcTable.mysql("db", "rentals", "rental", "u", "p")
    assert my.url == "jdbc:mysql://db:3306/rentals" and my.table == "rental"
