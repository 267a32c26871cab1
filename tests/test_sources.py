"""Test CSV round trips, schema enforcement and output path safety."""

import itertools
import re
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from tallyward import schemas
from tallyward.errors import MissingInputError, SchemaError, StorageError
from tallyward.operators.export import bi_flat_export
from tallyward.sources import storage
from tallyward.sources.csv import read_csv, read_export, write_csv
from tallyward.sources.extracts import read_extract
from tallyward.sources.tables import conform_to_schema, read_output_table, write_table
from tests.support import assert_same_rows, make_df

PAIR_SCHEMA = schemas.schema(first=schemas.STRING, second=schemas.STRING)
PERSON_SCHEMA = schemas.schema(name=schemas.STRING, age=schemas.INT)


def test_csv_round_trip_preserves_special_characters(spark, folder):
    tokens = ["a", ",", '"', "\\", "\n", "\r", " ", "\t", "#", "'", "₹", "\0", "NA"]
    texts = [
        "".join(combo)
        for n in (1, 2, 3)
        for combo in itertools.product(tokens, repeat=n)
    ]
    rows = [*zip(texts, reversed(texts)), (None, None)]
    write_csv(make_df(spark, PAIR_SCHEMA, [*rows, ("", "")]), folder)
    assert_same_rows(read_export(spark, folder, PAIR_SCHEMA), [*rows, (None, None)])


def test_external_csv_columns_are_matched_by_name_and_cast(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_bytes(
        'age,note,name\r\n34.0,x,"Ann, B"\r\nN/A,y,None\r\n'.encode("utf-8-sig")
    )
    assert_same_rows(
        read_csv(spark, str(path), PERSON_SCHEMA), [("Ann, B", 34), (None, None)]
    )


def test_read_extract_accepts_legacy_headers(spark, tmp_path):
    (tmp_path / "clinicians.csv").write_text(
        "ClinicianID,Name,Specialization,Qualification,Experience_Yrs,HireDate\n"
        "C1,Dr. A,Art,MSc,3,2020-05-06\n"
    )
    (clinician,) = read_extract(spark, str(tmp_path), "clinicians").collect()
    assert (clinician.clinician_name, clinician.hire_date) == (
        "Dr. A",
        date(2020, 5, 6),
    )


def test_missing_or_invalid_csv_raises_descriptive_error(spark, tmp_path):
    def write_and_read(text):
        path = tmp_path / f"{len(text)}.csv"
        path.write_text(text)
        return read_csv(spark, str(path), PERSON_SCHEMA).collect()

    with pytest.raises(MissingInputError):
        read_csv(spark, str(tmp_path / "absent.csv"), PERSON_SCHEMA)
    with pytest.raises(SchemaError, match="lacks the columns age"):
        write_and_read("name\nAnn\n")
    with pytest.raises(Exception, match="Column age must be int but holds: old"):
        write_and_read("name,age\nAnn,old\n")
    with pytest.raises(Exception, match="MALFORMED"):
        write_and_read("name,age\nAnn,3,surplus\n")


@pytest.mark.parametrize(
    "column, text",
    [
        ("invoice_date", "45123"),
        ("invoice_date", "2024"),
        ("invoice_date", "2024-03-05 not a date"),
        ("invoice_date", "2024-02-30"),
        ("amount", "10.999"),
        ("amount", "123456789"),
        ("patient_age", "34.5"),
        ("session_fee", "500d"),
        ("attended", "t"),
    ],
)
def test_invalid_value_is_rejected_instead_of_coerced(spark, tmp_path, column, text):
    data_type = schemas.schema(schemas.BILLING, schemas.CLINIC_RAW)[column].dataType
    (tmp_path / "one.csv").write_text(f"{column}\n{text}\n")
    with pytest.raises(
        Exception, match=f"Column {column} must be .* but holds: {re.escape(text)}"
    ):
        read_csv(spark, str(tmp_path), schemas.schema(**{column: data_type})).collect()


def test_accepts_lossless_decimal_formats(spark, tmp_path):
    (tmp_path / "one.csv").write_text("amount\n10\n-.5\n10.9900\n")
    amounts_df = read_csv(spark, str(tmp_path), schemas.schema(amount=schemas.MONEY))
    assert_same_rows(amounts_df, [(10,), (Decimal("-0.5"),), (Decimal("10.99"),)])


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with storage.Scratch() as scratch:
        released_df = scratch.write(spark.range(3))
        retained_df = scratch.write(spark.range(3))
        files = [released_df.inputFiles()[0], retained_df.inputFiles()[0]]
        storage.release_materialized(released_df)
        assert [storage.exists(spark, file) for file in files] == [False, True]
    assert not storage.exists(spark, files[1])


def test_conform_to_schema_casts_numerics_and_rejects_other_types(spark):
    people_df = spark.sql("SELECT 3L AS age, 'Ann' AS name, 1 AS extra")
    assert conform_to_schema(people_df, PERSON_SCHEMA, "People").dtypes == [
        ("name", "string"),
        ("age", "int"),
    ]
    with pytest.raises(SchemaError, match="age as string"):
        conform_to_schema(
            spark.sql("SELECT '3' AS age, 'Ann' AS name"), PERSON_SCHEMA, "People"
        )


def test_export_sanitizes_column_names(spark):
    df = spark.sql(
        "SELECT ' x ' AS `rate (%)`, true AS `a.b`, DATE '2024-01-02' AS `é`"
    )
    assert bi_flat_export(df).first().asDict() == {
        "rate____": "x",
        "a_b": "Yes",
        "_": "2024-01-02",
    }
    with pytest.raises(SchemaError, match="collide"):
        bi_flat_export(spark.sql("SELECT 1 AS `a b`, 2 AS `a-b`"))


def test_write_table_does_not_overwrite_non_table_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(StorageError):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_table_without_success_marker_is_treated_as_missing(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path))
    (tmp_path / storage.SUCCESS_MARKER).unlink()
    with pytest.raises(MissingInputError):
        read_output_table(spark, str(tmp_path))


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(**conf):
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=sc)

    assert (
        storage.get_checkpoint_dir(
            make_cluster_session(**{"spark.checkpoint.dir": "/shared/"})
        )
        == "/shared"
    )
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(make_cluster_session())
