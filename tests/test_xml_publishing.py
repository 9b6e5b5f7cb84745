import re
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from tabledoc.functions import xml_fields
from tabledoc.functions.xml_text import Markup, replace_forbidden_chars, xml_text
from tabledoc.jobs import xml_publishing
from tabledoc.operators import generate
from tabledoc.operators.documents import shred_xml
from tabledoc.sources.inputs import literal_rows
from tabledoc.tables.versions import get_current_export_path
from tests.awkward_tables import TEXTS
from tests.helpers import (
    LARGE_DATA_CONF,
    to_multiset,
    read_input_rows,
    session_settings,
    tuples,
)


@pytest.fixture
def row(spark):
    values = (
        "x",
        None,
        True,
        datetime(2024, 1, 2, 3, 4, 5, 6_999),
        date(2024, 1, 2),
        Decimal("-0.50"),
    )
    df = literal_rows(
        spark,
        [values],
        "a string, b string, c boolean, d timestamp_ntz, e date, f decimal(5,2)",
    )
    return df.withColumns({"empty": F.lit(""), "xml": F.lit("<B/>")})


def read_part_files(folder) -> list[str]:
    return [
        path.read_bytes().decode()
        for path in sorted(Path(folder).iterdir())
        if path.name.startswith("part-")
    ]


@pytest.mark.parametrize(
    ("layout", "tag", "expected"),
    [
        (
            {"A/B": "a", "A/@c": "c", "D": "a", "A/E": "a"},
            "R",
            '<R><A c="1"><B>x</B></A><D>x</D><A><E>x</E></A></R>',
        ),
        ({"@b": "b", "A/B": "b", "A/@c": "b", "C": "b"}, "R", "<R></R>"),
        (
            {"@d": "d", "@e": "e", "@f": "f"},
            "R",
            '<R d="2024-01-02T03:04:05.006" e="2024-01-02" f="-0.50"/>',
        ),
        ({"A/@f": "f", "A": "a", "B": "empty"}, None, '<A f="-0.50">x</A><B></B>'),
        ([("A", "a"), ("A", "c")], None, "<A>x1</A>"),
        ({"A": Markup("xml"), "C": "xml"}, None, "<A><B/></A><C>&lt;B/&gt;</C>"),
    ],
)
def test_layout_paths_determine_xml_structure(row, layout, tag, expected):
    assert tuples(row.select(xml_text(row, layout, tag))) == [(expected,)]


@pytest.mark.parametrize(
    ("layout", "tag"),
    [
        ({"two words": "a"}, "R"),
        ({"@a/B": "a"}, "R"),
        ({"A": "a"}, "1st"),
        ({"@a": "a"}, None),
        ([("@a", "a"), ("@a", "b")], "R"),
        ({"@a": Markup("a")}, "R"),
    ],
)
def test_layout_producing_malformed_xml_is_rejected(row, layout, tag):
    with pytest.raises(ValueError):
        xml_text(row, layout, tag)


def test_small_decimals_do_not_use_scientific_notation(spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        df = spark.sql("SELECT 0.00000001 AS tiny")
        assert tuples(df.select(xml_text(df, {"A": "tiny"}))) == [
            ("<A>0.00000001</A>",)
        ]


def test_text_round_trips_through_xml(spark):
    texts_df = literal_rows(spark, [(text,) for text in TEXTS], "text string")
    xml_df = texts_df.withColumn(
        "xml", xml_text(texts_df, {"@a": "text", "b": "text"}, "r")
    )
    parsed_df = shred_xml(
        xml_df, "xml", {"a": xml_fields.value("/r/@a"), "b": xml_fields.value("/r/b")}
    )
    for expected, attribute, content in tuples(
        parsed_df.select(replace_forbidden_chars("text"), "a", "b")
    ):
        assert attribute == content == expected


def test_department_element_contains_aggregates_and_top_earners(spark):
    elements = dict(
        tuples(xml_publishing.build_department_elements(generate.employees(spark, 500)))
    )
    engineering = ElementTree.fromstring(elements["Engineering"])
    assert (engineering.get("TotalEmployees"), engineering.get("AverageSalary")) == (
        "100",
        "84250.000000",
    )
    assert [employee.get("Name") for employee in engineering.iter("Employee")] == [
        f"Employee {n}" for n in (70, 145, 220)
    ]


def test_pagination_fills_consecutive_pages(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        pages = sorted(
            tuples(
                xml_publishing.build_engineering_pages(
                    generate.employees(spark, 100), page_size=7
                )
            )
        )
    assert [page[:2] for page in pages] == [(1, 7), (2, 7), (3, 6)]
    assert re.findall(r"<ID>(\d+)", "".join(page[2] for page in pages)) == [
        str(n) for n in range(5, 101, 5)
    ]


def test_report_part_files_concatenate_in_filename_order(spark, awkward_dir, database):
    with session_settings(spark, LARGE_DATA_CONF):
        report_df = xml_publishing.xml_publish_report(
            spark, awkward_dir, database.path, datetime(2030, 5, 6)
        )
        fragments = sorted(tuples(report_df))
    file_contents = read_part_files(
        get_current_export_path(spark, database.path_of("enterprise_report"))
    )
    assert len(file_contents) > 1
    assert "".join(file_contents) == "".join(text for _, text in fragments)
    assert (
        ElementTree.fromstring("".join(file_contents))
        .find("Report")
        .get("GeneratedDate")
        == "2030-05-06T00:00:00"
    )


def test_rooted_documents_match_fragments_with_small_file_splits(
    spark, data_dir, database
):
    session = spark.newSession()
    small_split_conf = {
        "parquet.block.size": "30000",
        "spark.sql.files.maxPartitionBytes": "12k",
    }
    for key, value in (LARGE_DATA_CONF | small_split_conf).items():
        session.conf.set(key, value)
    fragments = sorted(
        tuples(xml_publishing.xml_publish_documents(session, data_dir, database.path))
    )
    export_path = get_current_export_path(spark, database.path_of("rooted_documents"))
    for root_tag in ("Employees", "CompanyData", "EmployeeDirectory"):
        document = "".join(
            path.read_bytes().decode()
            for path in sorted(Path(export_path, root_tag).glob("[!.]*"))
        )
        assert document == "".join(
            text for name, _, text in fragments if name == root_tag
        )
        assert ElementTree.fromstring(document).tag == root_tag


def test_employee_exports_are_well_formed_and_complete(spark, data_dir, database):
    salaries_by_department = defaultdict(list)
    for *_, department, salary in read_input_rows(data_dir, "employees"):
        salaries_by_department[department].append(salary)
    all_salaries = [
        salary for salaries in salaries_by_department.values() for salary in salaries
    ]
    salaries_by_export = {
        **dict.fromkeys(["auto", "unwrapped", "report", "path"], all_salaries),
        "nested": [
            salary
            for salaries in salaries_by_department.values()
            for salary in sorted(salaries)[-3:]
        ],
        "scalar": salaries_by_department["Engineering"],
    }
    root_tags = dict(
        unwrapped="Employees",
        nested="CompanyData",
        path="EmployeeDirectory",
        report="EnterpriseReport",
    )

    totals_df = xml_publishing.employee_xml_export(spark, data_dir, database.path)

    export_path = get_current_export_path(spark, database.path_of("employee_exports"))
    file_contents = {
        name: read_part_files(f"{export_path}/{name}") for name in salaries_by_export
    }
    assert to_multiset(totals_df) == to_multiset(
        (name, len(salaries), sum(salaries, Decimal("0.00")), len(file_contents[name]))
        for name, salaries in salaries_by_export.items()
    )
    for name, salaries in salaries_by_export.items():
        root = ElementTree.fromstring(
            ("{}" if name in root_tags else "<all>{}</all>").format(
                "".join(file_contents[name])
            )
        )
        assert root.tag == root_tags.get(name, "all")
        tags = [element.tag for element in root.iter()]
        assert sum(
            tag in ("employees", "Employee", "EngineeringEmployee") for tag in tags
        ) == len(salaries)


def test_incomplete_exports_are_not_published(
    spark, awkward_dir, database, monkeypatch
):
    filter_engineers = xml_publishing._engineers
    monkeypatch.setattr(
        xml_publishing,
        "_engineers",
        lambda employees: filter_engineers(employees.filter("salary > 0")),
    )
    with pytest.raises(RuntimeError, match="incomplete exports"):
        xml_publishing.employee_xml_export(spark, awkward_dir, database.path)
    with pytest.raises(FileNotFoundError):
        get_current_export_path(spark, database.path_of("employee_exports"))


def test_rerun_replaces_published_documents(spark, sample_dir, awkward_dir, database):
    xml_publishing.xml_publish_root(spark, sample_dir, database.path)
    xml_publishing.xml_publish_root(spark, awkward_dir, database.path)
    documents = read_part_files(
        get_current_export_path(spark, database.path_of("employee_documents"))
    )
    ids = [
        int(employee.get("EmployeeID"))
        for text in documents
        for employee in ElementTree.fromstring(text)
    ]
    assert sorted(ids) == sorted(
        row[0] for row in read_input_rows(awkward_dir, "employees")
    )
