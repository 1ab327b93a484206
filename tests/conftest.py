from __future__ import annotations

import shutil

import numpy as np
import pandas as pd
import pytest

from rankcast.runtime import release_scratch
from rankcast.session import build_session
from rankcast.sources.outputs import Outputs
from rankcast.sources.tables import OPTIONAL_IMPRESSION_COLUMNS, SIDES, TABLE_SCHEMAS
from tests.helpers import get_data_dir, read_table, write_table

TEST_SPARK_CONF = {
    # Use a time zone with daylight saving time to expose time zone dependencies.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "3g",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = build_session(
        "rankcast-tests", "local[4]", TEST_SPARK_CONF | warehouse_conf
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    release_scratch(session)
    session.stop()


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "outputs"))


@pytest.fixture(scope="session")
def tiny():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small():
    return get_data_dir("sf0.01")


def _make_edge_case_impressions(
    pdf: pd.DataFrame, rng: np.random.Generator
) -> pd.DataFrame:
    pdf.loc[rng.random(len(pdf)) < 1 / 3, "srch_id"] = -7
    pdf.loc[rng.random(len(pdf)) < 1 / 3, "prop_id"] = 2**40
    rare_hotel_index = pdf.sample(12, random_state=rng).index
    pdf.loc[rare_hotel_index, "prop_id"] = rng.integers(1, 20, len(rare_hotel_index))
    for column in pdf.columns.intersection(OPTIONAL_IMPRESSION_COLUMNS):
        pdf.loc[rng.random(len(pdf)) < 0.05, column] = np.nan
    # Timestamps in a DST gap, in a DST overlap, and before the Unix epoch with fractional seconds.
    edge_case_timestamps = [
        "2024-03-10 02:30:00.0",
        "2023-11-05 01:30:00.0",
        "1969-12-31 23:59:58.5",
    ]
    pdf.loc[pdf.index[:3], "date_time"] = pd.to_datetime(edge_case_timestamps)
    pdf.loc[pdf.index[3:8], "price_usd"] = [0, -1, 100_000, 100_000.01, 0]
    pdf.loc[
        pdf.index[8:40],
        ["srch_length_of_stay", "srch_adults_count", "srch_children_count"],
    ] = 0
    return pd.concat([pdf, pdf.iloc[[50] * 150], pdf.sample(40, random_state=rng)])


@pytest.fixture(scope="session")
def awkward(tiny, tmp_path_factory):
    """The smallest tables with a hot search, a hot hotel, a heap of copies, more gaps and odd values."""
    folder = tmp_path_factory.mktemp("awkward")
    rng = np.random.default_rng(0)
    for name in TABLE_SCHEMAS:
        shutil.copyfile(f"{tiny}/{name}.parquet", folder / f"{name}.parquet")
    for name in (f"{side}_impressions" for side in SIDES):
        write_table(
            folder, name, _make_edge_case_impressions(read_table(tiny, name), rng)
        )
    sensor_log = read_table(tiny, "sensor_log")
    base_rows = sensor_log[sensor_log.person_id == sensor_log.person_id.mode()[0]]
    cloned_rows = base_rows.assign(person_id="Zoë/the twin")
    no_mood_rows = base_rows[base_rows.variable_name != "mood"].assign(
        person_id=' no "mood", ' * 40
    )
    constant_mood_rows = base_rows.assign(
        person_id="steady",
        reading=base_rows.reading.where(base_rows.variable_name != "mood", 7.0),
    )
    sensor_log = pd.concat(
        [
            sensor_log,
            cloned_rows,
            no_mood_rows,
            constant_mood_rows[constant_mood_rows.variable_name != "activity"],
        ],
        ignore_index=True,
    )
    # Cover both null and NaN as missing readings.
    readings = sensor_log.reading.astype(object).mask(sensor_log.index % 97 == 0, None)
    write_table(
        folder,
        "sensor_log",
        sensor_log.assign(row_no=sensor_log.index, reading=readings).to_dict("records"),
    )
    return str(folder)
