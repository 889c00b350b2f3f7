import os
from pathlib import Path

import pytest

from fleetgauge.plans.workspace import store
from fleetgauge.session import local_session
from fleetgauge.sources.daily_files import parse_lines
from tests import awkward
from tests.building import write_tables

pytest.register_assert_rewrite("tests.comparing")

# Eight manually verified records. Some lines intentionally omit trailing fields.
TINY_FILES = {
    "records_2024_01_01": [
        "ann,AB-1,22.30,114.10,80,90,North Depot,2024-01-01 08:00:00,1",
        "ann,AB-1,22.31,114.11,125,90,,2024-01-01 08:00:10,,,,,,1",
        'ann,AB-1,22.32,114.12,100,91,"Pier 4, ""East"" Gate",2024-01-01 23:59:59,,1,,,,,1,12',
        "Bob,CD-2,9.50,99.90,40,180,Ramp_5%,2024-01-01 09:00:00,,,1,,,,,,0",
    ],
    "records_2024_01_02": [
        "ann,AB-1,22.33,114.13,60,92,Ramp 50,2024-01-02 00:00:00,,,,,,,,,1,,1",
        "Bob,CD-2,9.51,99.91,45,180,,2024-01-02 09:00:00,,,,1,7,,,,,1",
        "Bob,EF-3,9.52,99.92,,181,,2024-01-02 09:00:10",
        "cy,GH-4,10.00,100.00,,777,,2024-01-02 10:00:00",
    ],
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session whose time zone has a half-hour offset and DST; results must still be UTC."""
    spark_conf = {
        "spark.master": "local[8, 2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
    }
    session = local_session(8, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if not (directory := os.environ.get("TEST_DATA_DIR")):
        message = (
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
        pytest.fail(message, pytrace=False)
    return Path(directory)


@pytest.fixture(scope="session")
def fleet_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_fleet_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("tiny")
    for name, lines in TINY_FILES.items():
        (directory / name).write_text("\n".join(lines) + "\n")
    return str(directory)


@pytest.fixture(scope="session")
def tiny(spark):
    """Return the parsed `TINY_FILES` records, using line numbers as IDs."""
    lines = [line for file_lines in TINY_FILES.values() for line in file_lines]
    lines_df = spark.createDataFrame(
        list(enumerate(lines, 1)), "id bigint, line string"
    )
    return store(parse_lines(lines_df).drop("line"), "tiny")
