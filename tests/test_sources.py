import random
import uuid
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tabledoc.sources import text_files
from tabledoc.sources.folders import scan_folders, write_folders
from tabledoc.sources.inputs import literal_rows, read_table
from tabledoc.sources.scratch import shared_folder
from tests.helpers import to_multiset, session_settings

TEXT_FORMATS = {
    "csv": (text_files.write_csv, text_files.read_csv),
    "json": (text_files.write_json_lines, text_files.read_json_lines),
}


@pytest.mark.parametrize("columns", [1, 3])
@pytest.mark.parametrize("file_format", TEXT_FORMATS)
def test_round_trip_preserves_arbitrary_strings(spark, tmp_path, file_format, columns):
    rng, tokens = random.Random(3), [
        *'\\N",\r\n\t #\0\x1a',
        chr(0xFEFF),
        "🌵",
        "\\N",
        "NULL",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3_000)] + [
        None
    ] * 200
    schema = ", ".join(f"c{n} string" for n in range(columns))
    df = literal_rows(
        spark, [rng.choices(texts, k=columns) for _ in range(5_000)], schema
    )
    write, read = TEXT_FORMATS[file_format]
    write(df, f"{tmp_path}/[out]")
    assert to_multiset(read(spark, f"{tmp_path}/[out]", schema)) == to_multiset(df)


@pytest.mark.parametrize("file_format", TEXT_FORMATS)
def test_round_trip_preserves_numbers_booleans_and_timestamps(
    spark, awkward_dir, tmp_path, file_format
):
    df, (write, read) = (
        read_table(spark, awkward_dir, "wide_records"),
        TEXT_FORMATS[file_format],
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        write(df, f"{tmp_path}/out")
        assert to_multiset(read(spark, f"{tmp_path}/out", df.schema)) == to_multiset(df)


def test_folder_names_are_not_glob_expanded_or_url_decoded(spark, tmp_path, caplog):
    names = [
        "a b",
        "a%20b",
        "[k]",
        "k",
        "`[k]`",
        "*",
        "{a,b}",
        "?",
        "(50%)",
        "back\\slash",
        "x=1",
        "_own",
        "no rows",
    ]
    df = literal_rows(spark, enumerate(names[:-1]), "id int, name string")
    write_folders(df, F.col("name"), names, str(tmp_path))

    scanned_df = scan_folders(
        spark, str(tmp_path), names[1:], df.schema, optional=[names[0], "[absent]"]
    )

    assert sorted(path.name for path in tmp_path.iterdir()) == sorted(names)
    assert to_multiset(scanned_df) == to_multiset(df.selectExpr("*", "name"))
    assert "'[absent]' is absent" in caplog.text
    with pytest.raises(AnalysisException):
        scan_folders(spark, str(tmp_path), ["[absent]"], df.schema)
    with pytest.raises(FileExistsError):
        write_folders(df, F.col("name"), names, str(tmp_path))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
