import pytest

from tabledoc.jobs import json_products, ordering, reports, selections, xml_products
from tabledoc.sources.files import literal_path
from tabledoc.sources.inputs import read_table
from tests.helpers import to_multiset, read_input_rows, stopping_after


def test_wide_dataset_report_writes_extract_tables(spark, data_dir, database):
    records = read_input_rows(data_dir, "wide_records")
    reports.wide_dataset_report(spark, data_dir, database.path)
    assert to_multiset(database.open("record_extract").read()) == to_multiset(records)
    assert to_multiset(database.open("first_records").read()) == to_multiset(
        sorted(records)[:100]
    )
    assert to_multiset(database.open("highest_priced_records").read()) == to_multiset(
        ordering.top_k(spark, data_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        reports.wide_dataset_report,
        json_products.json_product_catalog,
        xml_products.xml_product_catalog,
    ],
)
def test_failed_report_cleans_up_temporary_tables(spark, awkward_dir, job):
    tables_before = spark.catalog.listTables()
    with pytest.raises(InterruptedError), stopping_after(1):
        job(spark, awkward_dir)
    assert spark.catalog.listTables() == tables_before


def test_empty_copy_preserves_schema_in_parquet_files(spark, awkward_dir, database):
    selections.filter_empty(spark, awkward_dir, database.path)
    table = database.open("catalog_objects_template")
    inferred_df = spark.read.parquet(literal_path(f"{table.path}/{table.parts[0]}"))
    assert (
        inferred_df.schema == read_table(spark, awkward_dir, "catalog_objects").schema
    )
