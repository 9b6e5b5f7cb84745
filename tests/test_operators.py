import random
import re
from collections import Counter
from decimal import Decimal
from itertools import pairwise, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabledoc.jobs import catalog, json_users, ordering, selections
from tabledoc.operators import copies, matching
from tabledoc.operators.gaps import find_key_gaps
from tabledoc.operators.hierarchy import find_roots
from tabledoc.operators.joins import lookup_join
from tabledoc.operators.long_texts import sort_by_text
from tabledoc.operators.matching import count_matches
from tabledoc.operators.numbering import sort_globally, number_rows, pad_file_numbers
from tabledoc.operators.products import (
    tiled_cross_join,
    preview_cross_join,
    self_cross_join_sizes,
)
from tabledoc.operators.sizing import repartition_if_small
from tabledoc.sources.inputs import limit_scan_files, literal_rows, read_table
from tabledoc.tables.versions import get_current_export_path
from tests.awkward_tables import DECOMPOSED_E
from tests.helpers import (
    LARGE_DATA_CONF,
    to_multiset,
    read_input_rows,
    get_physical_plan,
    session_settings,
    tuples,
    write_table,
)


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


def max_partition_fraction(df) -> float:
    sizes = Counter(
        partition_id
        for partition_id, *_ in tuples(df.select(F.spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sizes.total()


def ids_in_file_order(directory, id_column: str) -> list:
    paths = sorted(
        path for path in Path(directory).iterdir() if path.name.startswith("part-")
    )
    return [
        value for path in paths for value in pq.read_table(path)[id_column].to_pylist()
    ]


def write_employees(directory, texts):
    """Write one employee per string, using it as both the name and the department."""
    write_table(
        directory,
        "employees",
        [(n, text, "", text, Decimal(0)) for n, text in enumerate(texts)],
    )


@pytest.mark.parametrize("most_ids", [0, 100], ids=["shuffled", "broadcast"])
@pytest.mark.parametrize("count", [0, 3, 3_000])
def test_deduplicate_by_id_keeps_one_row_per_id(
    spark, as_if_large, monkeypatch, most_ids, count
):
    monkeypatch.setattr(copies, "MOST_BROADCAST_IDS", most_ids)
    ids_df = spark.range(count).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS count"
    )
    df = ids_df.selectExpr("string(count) AS content", "count")
    assert to_multiset(copies.deduplicate_by_id(df, "count")) == to_multiset(
        df.distinct()
    )


def test_deduplicate_by_id_shuffles_only_duplicate_rows(spark, as_if_large):
    df = spark.range(1_000, numPartitions=4).selectExpr(
        "id % 990 AS id", "int(id div 250) AS first_task"
    )
    partitions = copies.deduplicate_by_id(df, "id").rdd.glom().collect()
    assert {
        row.id
        for index, rows in enumerate(partitions)
        for row in rows
        if row.first_task != index
    } == set(range(10))


def test_redelivered_exports_are_deduplicated_in_large_table(spark, sample_dir):
    expected = to_multiset(json_users.json_open_nested(spark, sample_dir))
    with session_settings(spark, LARGE_DATA_CONF):
        assert to_multiset(json_users.json_open_nested(spark, sample_dir)) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, as_if_large, how):
    df = spark.range(3_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(1_000).selectExpr("int(id % 900) AS key", "id AS found")
    assert to_multiset(
        lookup_join(df, lookup_df, ["key"], spread_by="id", how=how)
    ) == to_multiset(df.join(lookup_df, "key", how))


def test_lookup_join_respects_collation_for_hot_keys(spark, as_if_large):
    df = spark.range(100).selectExpr(
        "id", "collate(if(id % 2 = 0, 'key', 'Key'), 'UNICODE_CI') AS key"
    )
    lookup_df = spark.range(1).selectExpr(
        "collate(concat('KEY', repeat('x', int(id))), 'UNICODE_CI') AS key"
    )
    assert lookup_join(df, lookup_df, ["key"], spread_by="id").count() == 100


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 7, id) AS key")
    counts_df = df.groupBy("key").count()
    assert max_partition_fraction(df.join(counts_df, "key")) > 0.5
    assert (
        max_partition_fraction(lookup_join(df, counts_df, ["key"], spread_by="id"))
        < 0.25
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_count_matches_with_hot_keys_equals_naive_join_counts(spark, settings):
    members_df = spark.range(900).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 AND id < 700 THEN -1 WHEN id % 7 = 0 THEN -2 ELSE id % 400 END AS key",
        "id div 9 AS team",
    )
    facts_df = spark.range(2_000).selectExpr(
        "if(id % 10 < 3, -1 - id % 2, id % 450) AS key",
        "if(id < 9, 9, hash(id) % 3) AS role",
        "hash(id, 1) % 150 AS page",
    )
    expected_df = (
        members_df.join(facts_df, "key")
        .groupBy("team", "role")
        .agg(F.count_distinct("id"), F.count_distinct("page"))
    )
    with session_settings(spark, settings):
        assert to_multiset(
            count_matches(
                members_df, facts_df, on="key", group="team", label="role", item="page"
            )
        ) == to_multiset(expected_df)


@pytest.mark.parametrize(("shared", "bits"), [(2, 63), (5, 63), (5, 2)])
def test_count_matches_avoids_join_explosion_within_hot_key_limit(
    spark, monkeypatch, shared, bits
):
    key_expr = f"if(id % 3 > 0, -1 - pmod(hash(id), {shared}), id) AS key"
    members_df = spark.range(4_000).selectExpr("id", key_expr, "id div 4 AS team")
    facts_df = members_df.selectExpr(
        "key", "id % 2 AS role", "pmod(hash(id, 1), 1500) AS page"
    )
    joined_dfs = []

    def lookup_join_spy(*args, **kwargs):
        joined_dfs.append(lookup_join(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(matching, "lookup_join", lookup_join_spy)
    monkeypatch.setattr(matching, "HEAVY_KEYS", bits)
    expected_df = (
        members_df.join(facts_df, "key")
        .groupBy("team", "role")
        .agg(F.count_distinct("id"), F.count_distinct("page"))
    )
    assert to_multiset(
        count_matches(
            members_df, facts_df, on="key", group="team", label="role", item="page"
        )
    ) == to_multiset(expected_df)
    assert (sum(df.count() for df in joined_dfs) < 3 * 4_000) == (shared <= bits)


def test_sort_by_text_orders_full_text_without_skew_using_short_partition_keys(
    spark, as_if_large
):
    text_expr = "elt(int(id % 3) + 1, repeat('é', 500) || char(33 + id % 199), repeat('f', 500), hex(id))"
    columns = "nullif(id % 3 div 2, 0) AS key", f"if(id > 1, {text_expr}, NULL) AS text"
    df = spark.range(6_000, numPartitions=16).selectExpr(*columns)
    sorted_df = sort_by_text(df, ["key"], "text")
    assert tuples(sorted_df) == sorted(
        tuples(df), key=lambda row: (row[0] or 0, row[1] or "")
    )
    assert max_partition_fraction(sorted_df) < 0.25
    assert (
        "text" not in re.search("rangepartitioning.*", get_physical_plan(sorted_df))[0]
    )


def test_pad_file_numbers_preserves_order_beyond_spark_default_padding(spark, tmp_path):
    file_numbers = [
        (0, 99),
        (0, 101),
        (0, 1_000),
        (20_000, 0),
        (99_999, 7),
        (100_000, 0),
        (100_000, 1_001),
    ]
    for task_id, file_no in file_numbers:
        (
            tmp_path / f"part-{task_id:05d}-0c1-c2-c{file_no:03d}.snappy.parquet"
        ).write_text(f"{task_id, file_no}")
    pad_file_numbers(spark, str(tmp_path))
    assert [
        path.read_text() for path in sorted(tmp_path.glob("*.snappy.parquet"))
    ] == list(map(str, file_numbers))


def test_export_is_ordered_by_file_name_with_over_1000_files_per_task(
    spark, sample_dir, database
):
    with session_settings(
        spark,
        {"spark.sql.files.maxRecordsPerFile": "9", "spark.sql.shuffle.partitions": "1"},
    ):
        positions = tuples(
            ordering.order_by_export(spark, sample_dir, database.path).select(
                "sort_pos", "row_id"
            )
        )
    written_ids = ids_in_file_order(
        get_current_export_path(spark, database.path_of("sorted_records")), "row_id"
    )
    assert len(written_ids) > 9 * 1_001 and written_ids == [
        row_id for _, row_id in sorted(positions)
    ]


def test_sort_globally_avoids_skew_from_duplicate_keys(spark, as_if_large):
    df = spark.range(30_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 7, id) AS key"
    )
    assert max_partition_fraction(sort_globally(df, ["key"])) < 0.25


@pytest.mark.parametrize("order", [[], ["key"]])
def test_row_numbers_are_consecutive_across_files(spark, as_if_large, order):
    df = spark.range(5_000, numPartitions=5).selectExpr("hash(id) % 50 AS key")
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "300"}):
        numbered_df = number_rows(df, "n", order)
    result = sorted(tuples(numbered_df.select("n", "key")))
    assert [n for n, _ in result] == list(range(1, 5_001))
    keys = [key for (key,) in tuples(df)]
    assert [key for _, key in result] == (sorted(keys) if order else keys)


def test_sorted_exports_are_ordered_by_file_name(
    spark, as_if_large, sample_dir, database
):
    positions = tuples(
        ordering.order_by_export(spark, sample_dir, database.path).select(
            "sort_pos", "row_id"
        )
    )
    written_ids = ids_in_file_order(
        get_current_export_path(spark, database.path_of("sorted_records")), "row_id"
    )
    assert written_ids == [row_id for _, row_id in sorted(positions)]

    catalog.catalog_object_report(spark, sample_dir, database.path)
    report = database.open("object_report")
    object_ids = ids_in_file_order(f"{report.path}/{report.parts[0]}", "object_id")
    assert object_ids and object_ids == sorted(object_ids)


def test_case_insensitive_sort_distinguishes_accents_and_spaces(spark, tmp_path):
    groups_desc = [
        ["Watermelon"],
        ["strawberry"],
        ["Kiwi "],
        ["kiwi", "KIWI", "Kiwi"],
        ["ef"],
        ["é", DECOMPOSED_E, "É"],
        ["E"],
        ["Banana"],
        ["apple"],
        ["a pple"],
        [" z"],
        [""],
    ]
    names = [name for group in reversed(groups_desc) for name in group]
    write_employees(tmp_path, names)
    result = sorted(
        tuples(
            ordering.sort_case_insensitive(spark, tmp_path).select(
                "sort_pos", "full_name"
            )
        )
    )
    assert result == list(
        enumerate((name for group in groups_desc for name in group), 1)
    )


def test_string_variants_match_by_collation(spark, as_if_large, tmp_path):
    departments = ["Café", "Café", "Caf" + DECOMPOSED_E, "CAFÉ", "Cafe", "Café ", ""]
    write_employees(tmp_path, departments)
    expected = [(2, 3, 4), (1, 3, 4), (1, 1, 4), (1, 1, 1), (1, 1, 1), (1, 1, 1)]
    assert to_multiset(ordering.collate_column(spark, tmp_path)) == to_multiset(
        (d, *n) for d, n in zip(departments[1:], expected)
    )


def test_find_key_gaps_handles_sparse_keys(spark):
    rng = random.Random(1)
    sparse_keys = {
        rng.randrange(-(2**bits), 2**bits) for bits in range(4, 62) for _ in range(30)
    }
    keys = [-(2**63), *sorted(sparse_keys), 2**63 - 1]
    expected = [
        (low + 1, high - 1, high - low - 1)
        for low, high in pairwise(keys)
        if high - low > 1
    ]
    assert to_multiset(
        find_key_gaps(
            literal_rows(spark, [(key,) for key in keys], "key bigint"), "key"
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "shuffled"]
)
def test_find_roots_handles_long_chains_random_edges_and_cycles(spark, settings):
    rng = random.Random(2)
    parents = {n: n - 1 for n in range(600)} | {
        n: rng.choice([None, *range(550, 1_000)]) for n in range(600, 1_000)
    }
    parents |= {1_000 + n: 1_000 + (n + 1) % 70 for n in range(80)}

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    with session_settings(spark, settings):
        roots_df = find_roots(
            literal_rows(spark, parents.items(), "id bigint, up bigint"), "id", "up"
        )
        assert to_multiset(roots_df) == to_multiset(
            (node, *find_root_and_depth(node)) for node in parents
        )


def test_tiled_cross_join_returns_each_pair_once(spark, as_if_large):
    left = [1, 1, None, *range(30)]
    right = [None, 5, 5, *range(20)]
    pairs_df = tiled_cross_join(
        literal_rows(spark, zip(left), "a int"),
        literal_rows(spark, zip(right), "b int"),
    )
    assert to_multiset(pairs_df) == to_multiset(product(left, right))


@pytest.mark.parametrize(
    ("sizes", "expected"), [((2, 3, 4), 24), ((5, 0), 0), ((3, 500), 100), ((1,), 1)]
)
def test_preview_cross_join_returns_distinct_rows_of_cartesian_product(
    spark, sizes, expected
):
    rows = tuples(
        preview_cross_join(
            {f"t{n}_": spark.range(size) for n, size in enumerate(sizes)}, 100
        )
    )
    assert sorted(row[0] for row in rows) == list(range(1, expected + 1))
    assert len({row[1:] for row in rows} & set(product(*map(range, sizes)))) == expected


def test_previews_contain_only_source_rows(spark, data_dir):
    objects = {row[:2] for row in read_input_rows(data_dir, "catalog_objects")}
    triples = tuples(catalog.join_cross_bounded(spark, data_dir))
    assert (
        len({row[1:] for row in triples})
        == len(triples)
        == min(1_000, len(objects) ** 3)
    )
    assert {row[n : n + 2] for row in triples for n in (1, 3, 5)} <= objects

    employees = set(read_input_rows(data_dir, "employees"))
    preview_rows = tuples(selections.limit_rows(spark, data_dir))
    assert sorted(row[0] for row in preview_rows) == list(
        range(1, min(500, len(employees)) + 1)
    )
    assert len({row[1:] for row in preview_rows} & employees) == len(preview_rows)


def test_preview_scans_only_required_files(spark, tmp_path):
    for start_id in range(0, 60, 10):
        write_table(
            tmp_path,
            "employees",
            [(start_id + n, "", "", "", Decimal(0)) for n in range(10)],
        )
    assert limit_scan_files(read_table(spark, tmp_path, "employees"), 15).count() == 20
    assert selections.limit_rows(spark, tmp_path, 15).count() == 15


def test_self_cross_join_sizes_are_exact_up_to_38_digits(spark):
    assert tuples(self_cross_join_sizes(spark.range(99), [1, 19, 20])) == [
        (1, 99),
        (19, 99**19),
        (20, None),
    ]


def test_repartition_if_small_skips_tiny_and_large_inputs(spark):
    tiny_df, small_df, large_df = (
        spark.range(size, numPartitions=1) for size in (10, 200_000, 10**12)
    )
    assert (
        repartition_if_small(tiny_df) is tiny_df
        and repartition_if_small(large_df) is large_df
    )
    assert repartition_if_small(small_df).rdd.getNumPartitions() == min(
        spark.sparkContext.defaultParallelism, 12
    )
