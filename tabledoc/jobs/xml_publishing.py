"""Publish tables as XML: one fragment per row, group or page, or full documents as directories of part files."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabledoc.functions.numeric import decimal_average, format_amount
from tabledoc.functions.temporal import timestamp_literal
from tabledoc.functions.text import fill_template
from tabledoc.functions.xml_text import Markup, xml_text
from tabledoc.jobs import sql_parts
from tabledoc.jobs.declarations import EMPLOYEES
from tabledoc.jobs.salaries import SALARY_LEVEL_EXPR, salary_level
from tabledoc.jobs.sql_parts import escape_xml_attribute, escape_xml_content
from tabledoc.operators.xml_publish import (
    XmlFragments,
    build_document_fragments,
    wrap_in_root,
    top_members_xml,
    xml_pages,
)
from tabledoc.session import run_concurrently
from tabledoc.sources.inputs import read_table
from tabledoc.sources.scratch import materialize
from tabledoc.sources.xml_files import read_xml_lines, read_xml_rows, write_xml
from tabledoc.tables.stored import Database
from tabledoc.tables.versions import new_export

REPORT_TITLE = "Company Employee Report"
REPORT_DATE = datetime(2026, 1, 1)
PAGE_SIZE = 1_000
TOP_EMPLOYEES = 3

# Per-export regex that matches the end of a complete employee element and captures its salary.
EMPLOYEE_ENDINGS = {
    "auto": r' Salary="([^"]*)"/>',
    "unwrapped": r"<Salary>([^<]*)</Salary></Employee>",
    "nested": r' Salary="([^"]*)"/>',
    "report": r' Salary="([^"]*)" Level="[^"]*"/></Employee>',
    "path": r"<Salary>\$([^<]*)</Salary></Position></Employee>",
    "scalar": r"<Salary>([^<]*)</Salary></EngineeringEmployee>",
}

_FIELDS = {
    "ID": "employee_id",
    "Name": "full_name",
    "Email": "email",
    "Department": "department",
    "Salary": "salary",
}


def build_attribute_element(employees: DataFrame) -> Column:
    """Build an element named after the table, with the columns as attributes."""
    return xml_text(
        employees, {f"@{name}": column for name, column in _FIELDS.items()}, "employees"
    )


def build_plain_element(employees: DataFrame) -> Column:
    """Build an ``Employee`` element from the layout paths alone, without a row tag."""
    layout = {
        "Employee/@EmployeeID": "employee_id",
        "Employee/FullName": "full_name",
        "Employee/EmailAddress": "email",
        "Employee/Department": "department",
        "Employee/Salary": "salary",
    }
    return xml_text(employees, layout)


def build_directory_element(employees: DataFrame) -> Column:
    """Build an ``Employee`` element with a description, contact details and a position."""
    layout = {
        "@EmployeeID": "employee_id",
        "Description": fill_template("Employee: {full_name} works in {department}"),
        "Contact/Name": "full_name",
        "Contact/Email": "email",
        "Position/Department": "department",
        "Position/Salary": fill_template("${amount}", amount=format_amount("salary")),
    }
    return xml_text(employees, layout, "Employee")


def aggregate_department_totals(employees: DataFrame) -> DataFrame:
    """Compute each department's ``head_count`` and ``average`` salary."""
    return employees.groupBy("department").agg(
        F.count("*").alias("head_count"), decimal_average("salary", 2).alias("average")
    )


def build_department_elements(
    employees: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Build each department's ``xml_text`` with its head count, average salary and highest-paid employees."""
    totals = totals or aggregate_department_totals(employees)
    member = xml_text(
        employees,
        {"@Name": "full_name", "@Email": "email", "@Salary": "salary"},
        "Employee",
    )
    top_earners = top_members_xml(
        employees,
        ["department"],
        [F.desc("salary"), "employee_id"],
        TOP_EMPLOYEES,
        member,
        "best",
    )
    departments = totals.join(top_earners, "department")
    layout = {
        "@DepartmentName": "department",
        "@TotalEmployees": "head_count",
        "@AverageSalary": "average",
        "TopEmployees": Markup("best"),
    }
    return departments.select(
        "department", xml_text(departments, layout, "Department").alias("xml_text")
    )


def build_report_fragments(
    employees: DataFrame, totals: DataFrame, generated: datetime
) -> XmlFragments:
    """Build the XML fragments for a timestamped report of all departments and their employees."""
    header = {
        "Report/@Title": F.lit(REPORT_TITLE),
        "Report/@GeneratedDate": timestamp_literal(generated),
    }
    layout = {
        "@ID": "employee_id",
        "PersonalInfo/@FullName": "full_name",
        "PersonalInfo/@Email": "email",
        "EmploymentInfo/@Salary": "salary",
        "EmploymentInfo/@Level": salary_level(),
    }
    return build_document_fragments(
        employees,
        totals,
        head=F.concat(F.lit("<EnterpriseReport>"), xml_text(employees, header)),
        tail=F.lit("</EnterpriseReport>"),
        group_by="department",
        group_tag="Department",
        group_attributes={"@Name": "department", "@Count": "head_count"},
        member=xml_text(employees, layout, "Employee"),
        member_order="employee_id",
    )


def build_engineering_pages(
    employees: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate Engineering employees in ID order and concatenate each page's XML fragments."""
    pages = xml_pages(
        _engineers(employees),
        ["employee_id"],
        _build_engineer_element(employees),
        page_size,
    )
    return pages.withColumnRenamed("row_count", "employee_count")


def xml_publish_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each employee as one element named after the table, with the columns as attributes."""
    employees = read_table(spark, data_dir, "employees")
    return employees.select(
        "employee_id", build_attribute_element(employees).alias("xml_text")
    )


XML_PUBLISH_AUTO_SQL = f"""
SELECT employee_id,
       '<employees ID="' || employee_id || '" Name="' || {escape_xml_attribute("full_name")}
       || '" Email="' || {escape_xml_attribute("email")} || '" Department="' || {escape_xml_attribute("department")}
       || '" Salary="' || salary || '"/>' AS xml_text
FROM employees
"""


def xml_publish_raw(
    spark: SparkSession, data_dir: str, tag: str = "Record"
) -> DataFrame:
    """Publish each wide record under the given row tag, with the columns as child elements and nulls omitted."""
    records = read_table(spark, data_dir, "wide_records")
    return records.select(
        "row_id",
        xml_text(records, {name: name for name in records.columns}, tag).alias(
            "xml_text"
        ),
    )


_RAW_ELEMENTS = ", ".join(
    f"'<column{n}>' || {escape_xml_content(f'column{n}::TEXT')} || '</column{n}>'"
    for n in range(1, 11)
)
XML_PUBLISH_RAW_SQL = f"""
SELECT row_id, concat('<Record><row_id>', row_id, '</row_id>', {_RAW_ELEMENTS}, '</Record>') AS xml_text
FROM (
    SELECT * REPLACE (strftime(column4, '%Y-%m-%dT%H:%M:%S.%g').replace('.000', '') AS column4, column5::INT AS column5)
    FROM wide_records
)
"""


def xml_publish_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an employee directory whose nested elements and attributes are defined by layout paths."""
    employees = read_table(spark, data_dir, "employees")
    return employees.select(
        "employee_id", build_directory_element(employees).alias("xml_text")
    )


XML_PUBLISH_PATH_SQL = f"""
SELECT employee_id,
       '<Employee EmployeeID="' || employee_id || '"><Description>Employee: ' || {escape_xml_content("full_name")}
       || ' works in ' || {escape_xml_content("department")} || '</Description><Contact><Name>' || {escape_xml_content("full_name")}
       || '</Name><Email>' || {escape_xml_content("email")} || '</Email></Contact><Position><Department>'
       || {escape_xml_content("department")} || '</Department><Salary>$' || {sql_parts.grouped_amount("salary")}
       || '</Salary></Position></Employee>' AS xml_text
FROM employees
"""


def xml_publish_unwrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish employees without a row element, so that every tag comes from the layout paths."""
    employees = read_table(spark, data_dir, "employees")
    return employees.select(
        "employee_id", build_plain_element(employees).alias("xml_text")
    )


XML_PUBLISH_UNWRAPPED_SQL = f"""
SELECT employee_id,
       '<Employee EmployeeID="' || employee_id || '"><FullName>' || {escape_xml_content("full_name")}
       || '</FullName><EmailAddress>' || {escape_xml_content("email")} || '</EmailAddress><Department>'
       || {escape_xml_content("department")} || '</Department><Salary>' || salary || '</Salary></Employee>' AS xml_text
FROM employees
"""


def xml_publish_root(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Write the employee table as XML documents with a root element, then read the files back into a DataFrame."""
    employees = read_table(spark, data_dir, "employees")
    with new_export(
        spark, Database(spark, database_dir).path_of("employee_documents")
    ) as export_dir:
        write_xml(
            employees, build_plain_element(employees), export_dir, root="Employees"
        )
    schema = "_EmployeeID bigint, FullName string, EmailAddress string, Department string, Salary decimal(12,2)"
    return read_xml_rows(spark, export_dir, "Employee", schema).toDF(*employees.columns)


XML_PUBLISH_ROOT_SQL = r"""
SELECT employee_id,
       regexp_replace(COLUMNS(['full_name', 'email', 'department']), '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]',
                      chr(65533), 'g'),
       salary
FROM employees
"""


def xml_publish_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each department with its head count, average salary and three highest-paid employees."""
    return build_department_elements(read_table(spark, data_dir, "employees"))


XML_PUBLISH_NESTED_SQL = f"""
WITH ranked AS (
    SELECT department, salary, row_number() OVER (PARTITION BY department ORDER BY salary DESC, employee_id) AS place,
           '<Employee Name="' || {escape_xml_attribute("full_name")} || '" Email="' || {escape_xml_attribute("email")}
           || '" Salary="' || salary || '"/>' AS member
    FROM employees
)
SELECT department,
       '<Department DepartmentName="' || {escape_xml_attribute("department")} || '" TotalEmployees="' || count(*)
       || '" AverageSalary="' || {sql_parts.decimal_average("salary")} || '"><TopEmployees>'
       || string_agg(member, '' ORDER BY place) FILTER (place <= 3) || '</TopEmployees></Department>' AS xml_text
FROM ranked GROUP BY department
"""


def xml_publish_report(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    generated: datetime = REPORT_DATE,
) -> DataFrame:
    """Publish a single timestamped report, of any size, listing all departments, employees and salary levels.

    Returns the numbered fragments. Concatenating the output files in filename order yields exactly those fragments.
    """
    employees = read_table(spark, data_dir, "employees")
    with new_export(
        spark, Database(spark, database_dir).path_of("enterprise_report")
    ) as export_dir:
        return build_report_fragments(
            employees, aggregate_department_totals(employees), generated
        ).publish(export_dir)


XML_PUBLISH_REPORT_SQL = f"""
WITH pieces(section, department, part, employee_id, xml_text) AS (
    SELECT 0, '', 0, 0,
           '<EnterpriseReport><Report Title="Company Employee Report" GeneratedDate="2026-01-01T00:00:00"/>'
    UNION ALL
    SELECT 1, department, 0, 0, '<Department Name="' || {escape_xml_attribute("department")} || '" Count="' || count(*) || '">'
    FROM employees GROUP BY department
    UNION ALL
    SELECT 1, department, 1, employee_id,
           '<Employee ID="' || employee_id || '"><PersonalInfo FullName="' || {escape_xml_attribute("full_name")}
           || '" Email="' || {escape_xml_attribute("email")} || '"/><EmploymentInfo Salary="' || salary
           || '" Level="' || {SALARY_LEVEL_EXPR} || '"/></Employee>'
    FROM employees
    UNION ALL SELECT DISTINCT 1, department, 2, 0, '</Department>' FROM employees
    UNION ALL SELECT 2, '', 0, 0, '</EnterpriseReport>'
)
SELECT row_number() OVER (ORDER BY section, department, part, employee_id) AS piece_no, xml_text FROM pieces
"""


def xml_publish_documents(
    spark: SparkSession, data_dir: str, database_dir: str | None = None
) -> DataFrame:
    """Publish the employee list, department summary and employee directory as separate XML documents of any size.

    Each document has a root element and is written to its own directory, as part files to be concatenated in
    filename order. Returns the numbered fragments of all three.
    """
    employees = read_table(spark, data_dir, "employees")
    document_specs = {
        "Employees": (employees, build_plain_element(employees), "employee_id"),
        "CompanyData": (
            build_department_elements(employees),
            F.col("xml_text"),
            "department",
        ),
        "EmployeeDirectory": (
            employees,
            build_directory_element(employees),
            "employee_id",
        ),
    }

    def publish(root: str, export_dir: str) -> DataFrame:
        df, element, sort_key = document_specs[root]
        fragments = wrap_in_root(df, element, root, [sort_key]).publish(
            f"{export_dir}/{root}"
        )
        return fragments.select(F.lit(root).alias("root_name"), "*")

    with new_export(
        spark, Database(spark, database_dir).path_of("rooted_documents")
    ) as export_dir:
        return reduce(
            DataFrame.union,
            run_concurrently(
                spark, *(partial(publish, root, export_dir) for root in document_specs)
            ),
        )


XML_PUBLISH_DOCUMENTS_SQL = f"""
WITH roots(root_name) AS (VALUES ('Employees'), ('CompanyData'), ('EmployeeDirectory')),
pieces(root_name, section, department, employee_id, xml_text) AS (
    SELECT root_name, 0, '', 0, '<' || root_name || '>' FROM roots
    UNION ALL SELECT 'Employees', 1, '', employee_id, xml_text FROM ({XML_PUBLISH_UNWRAPPED_SQL})
    UNION ALL SELECT 'CompanyData', 1, department, 0, xml_text FROM ({XML_PUBLISH_NESTED_SQL})
    UNION ALL SELECT 'EmployeeDirectory', 1, '', employee_id, xml_text FROM ({XML_PUBLISH_PATH_SQL})
    UNION ALL SELECT root_name, 2, '', 0, '</' || root_name || '>' FROM roots
)
SELECT root_name, row_number() OVER (PARTITION BY root_name ORDER BY section, department, employee_id) AS piece_no,
       xml_text
FROM pieces
"""


def xml_publish_scalar(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Concatenate the XML fragments of Engineering employees into one string per page."""
    return build_engineering_pages(read_table(spark, data_dir, "employees"), page_size)


XML_PUBLISH_SCALAR_SQL = f"""
SELECT page_no, CAST(count(*) AS INT) AS employee_count,
       string_agg('<EngineeringEmployee><ID>' || employee_id || '</ID><Name>' || {escape_xml_content("full_name")}
                  || '</Name><Email>' || {escape_xml_content("email")} || '</Email><Department>Engineering</Department>'
                  || '<Salary>' || salary || '</Salary></EngineeringEmployee>', '' ORDER BY employee_id) AS xml_data
FROM (
    SELECT *, (row_number() OVER (ORDER BY employee_id) + 999) // 1000 AS page_no
    FROM employees WHERE department = 'Engineering'
)
GROUP BY page_no
"""


def employee_xml_export(
    spark: SparkSession,
    data_dir: str,
    database_dir: str | None = None,
    generated: datetime = REPORT_DATE,
) -> DataFrame:
    """Export a snapshot of the stored employee table in six XML formats, replacing all previous exports at once.

    Each export consists of part files concatenated in filename order. Returns the employee element count and salary
    total read back from each export. If any export is missing an employee, the job fails and the previous exports
    remain current.
    """
    database = Database(spark, database_dir)
    employees = database.table_from(
        "employees", EMPLOYEES, read_table(spark, data_dir, "employees")
    ).read()
    departments = materialize(aggregate_department_totals(employees))
    exports = {
        "auto": XmlFragments(employees, build_attribute_element(employees)),
        "unwrapped": wrap_in_root(
            employees, build_plain_element(employees), "Employees"
        ),
        "nested": wrap_in_root(
            build_department_elements(employees, departments),
            F.col("xml_text"),
            "CompanyData",
        ),
        "report": build_report_fragments(employees, departments, generated),
        "path": wrap_in_root(
            employees, build_directory_element(employees), "EmployeeDirectory"
        ),
        "scalar": XmlFragments(
            _engineers(employees), _build_engineer_element(employees), ["employee_id"]
        ),
    }
    with new_export(spark, database.path_of("employee_exports")) as export_dir:
        run_concurrently(
            spark,
            *(
                partial(fragments.write_lines, f"{export_dir}/{name}")
                for name, fragments in exports.items()
            ),
        )
        summaries = reduce(
            DataFrame.union,
            (
                _summarize_export(spark, name, f"{export_dir}/{name}")
                for name in exports
            ),
        )
        totals, expected = run_concurrently(
            spark,
            partial(materialize, summaries),
            partial(_get_expected_element_counts, departments),
        )
        if (
            actual := dict(totals.select("export_name", "employee_elements").collect())
        ) != expected:
            raise RuntimeError(
                f"incomplete exports: found {actual} employee elements, expected {expected}"
            )
    return totals


def _engineers(employees: DataFrame) -> DataFrame:
    return employees.filter("department = 'Engineering'")


def _build_engineer_element(employees: DataFrame) -> Column:
    return xml_text(employees, _FIELDS, "EngineeringEmployee")


def _get_expected_element_counts(departments: DataFrame) -> dict[str, int]:
    """Return the expected number of employee elements in each export."""
    departments = departments.withColumnRenamed("head_count", "count")
    sum_exprs = (
        "sum(count)",
        f"sum(least(count, {TOP_EMPLOYEES}))",
        "sum(count) FILTER (WHERE department = 'Engineering')",
    )
    num_employees, num_top_earners, num_engineers = (
        total or 0 for total in departments.selectExpr(*sum_exprs).first()
    )
    return dict.fromkeys(EMPLOYEE_ENDINGS, num_employees) | {
        "nested": num_top_earners,
        "scalar": num_engineers,
    }


def _summarize_export(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Return an export's employee element count, salary total and file count.

    Values are always escaped, so the regex can only match actual markup.
    """
    lines = read_xml_lines(spark, path)
    salaries = lines.select(
        F.explode(F.regexp_extract_all("line", F.lit(EMPLOYEE_ENDINGS[name]))).alias(
            "salary"
        )
    )
    return salaries.selectExpr(
        f"'{name}' AS export_name",
        "count(*) AS employee_elements",
        "coalesce(sum(CAST(replace(salary, ',') AS decimal(28,2))), 0) AS salary_total",
        f"{len(lines.inputFiles())}L AS file_count",
    )
