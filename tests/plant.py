"""Test data builders for plant sensor tables. All readings and malformed CSV lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from millwright.record import FIELDS, READINGS_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA

START_TIME = datetime(2025, 2, 3)
HEADER = ",".join(field.header for field in FIELDS)
NAN, INF = float("nan"), float("inf")

SCHEMAS = {
    "sensor_readings": READINGS_SCHEMA,
    "sensor_csv_lines": "file_id bigint, line_no bigint, line_text string",
    "sensor_csv_files": "file_id bigint, file_name string, arrived_at timestamp_ntz",
    "reading_corrections": f"change_id bigint, changed_at timestamp_ntz, change_kind string, {RECORD_SCHEMA}",
    "measure_limits": "measure_name string, low_limit double, high_limit double",
    "logger_readings": READINGS_SCHEMA,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_HEALTHY_READING = {
    "sensor_id": "SN-1",
    "reading_time": START_TIME,
    "voltage_v": 230,
    "current_a": 8.5,
    "temperature_c": 45,
    "power_w": 1800.0,
    "humidity_pct": 40,
    "vibration_ms2": 1.25,
    "equipment_id": "EQ-1",
    "operational_status": "Running",
    "fault_status": "Normal",
    "failure_type": "None",
    "last_maintenance_date": date(2025, 1, 30),
    "maintenance_type": "Preventive",
    "failure_history": "Clean",
    "repair_time_hours": 2,
    "maintenance_cost_usd": 300,
    "ambient_temperature_c": 20,
    "ambient_humidity_pct": 50,
    "external_factors": "Calm",
    "x": 10,
    "y": 5,
    "z": 0,
    "equipment_relationship": "Standalone",
    "equipment_criticality": "High",
    "fault_detected": 0,
    "predictive_maintenance_trigger": 0,
}


def hours_after_start(hours: float) -> datetime:
    """Return ``START_TIME`` offset by the given number of hours."""
    return START_TIME + timedelta(hours=hours)


def make_reading(hours: float = 0, **fields) -> dict:
    """Build a healthy reading with no arrival delay, applying ``fields`` as overrides."""
    return {
        **_HEALTHY_READING,
        "reading_time": hours_after_start(hours),
        "arrived_at": hours_after_start(hours),
        **fields,
    }


def make_csv_line(record: dict | None = None, **texts: str) -> str:
    """Serialize a record in the logger's CSV format, overriding the given fields with verbatim text."""

    def format_value(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '\\"') + '"' if "," in text or '"' in text else text
        )

    return ",".join(
        texts.get(name, format_value((record or _HEALTHY_READING)[name]))
        for name in RECORD_COLUMNS
    )


def make_arrow_table(rows, schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples using a DDL schema string."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark, rows, schema: str = READINGS_SCHEMA):
    """Build a DataFrame from dicts or tuples, using the readings schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_landing_tables(landing_dir: Path, **tables) -> str:
    """Write all landing tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            landing_dir / f"{name}.parquet",
        )
    return str(landing_dir)


def append_readings_file(readings_dir: Path, rows: list[dict]) -> Path:
    """Write readings to a new Parquet file in the directory and return the file's path."""
    readings_dir.mkdir(exist_ok=True)
    file_path = readings_dir / f"{len(list(readings_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, READINGS_SCHEMA), file_path)
    return file_path


def _generate_valid_reading(rng: random.Random) -> dict:
    equipment_num = rng.choice([7, 7, 7, 1, 2, 3, 10, 11, rng.randrange(20, 90)])
    # A three-hour grid produces frequent timestamp ties and gaps of exactly 6, 24, 48 and 168 hours.
    hours = 3 * rng.randrange(-20, 130) + rng.choice([0, 0, 0, 0.5])
    return make_reading(
        hours,
        arrived_at=hours_after_start(
            hours + rng.choice([-1, 0, 0, 2, 2, 2.001, 30, 170])
        ),
        sensor_id=f"SN-{equipment_num}-{rng.randrange(2)}",
        equipment_id=f"EQ-{equipment_num}",
        voltage_v=rng.randint(220, 240),
        current_a=round(rng.uniform(0, 15), 2),
        temperature_c=rng.randint(10, 80),
        power_w=round(rng.uniform(0, 3000), 1),
        vibration_ms2=rng.choice(
            [rng.randint(100, 180)] * 15 + [rng.randint(200, 2000)]
        )
        / 128,
        operational_status=rng.choice(["Running", "Idle"]),
        fault_status=rng.choice(["Normal", "Warning", "Fault"]),
        failure_type=rng.choice(["None", "None", "Overload", "Overheating"]),
        last_maintenance_date=hours_after_start(hours // 120 * 120).date(),
        maintenance_type=rng.choice(["Preventive", "Corrective"]),
        repair_time_hours=rng.randint(0, 12),
        maintenance_cost_usd=rng.randint(-100, 900),
        x=6 * equipment_num - 40 + rng.choice([0, 0, 4]),
        y=rng.choice([0, 8]),
        z=rng.choice([0, 0, 0, 1]),
        equipment_criticality=rng.choice(["High"] * 5 + ["Medium", "Low"]),
        fault_detected=int(rng.random() < 0.3),
        predictive_maintenance_trigger=int(rng.random() < 0.3),
    )


_EDGE_CASE_LABELS = [
    "",
    " ",
    " High",
    "high ",
    "None ",
    "\tNone",
    "café",
    "café",
    "￮",
    "🔧",
    'a, "b" c',
]
_EDGE_CASE_VALUES = {
    "string": _EDGE_CASE_LABELS,
    "int": [-127, -1, 0, 2, 850],
    "double": [0.0, -0.0, -3.5],
    "date": [date(2026, 1, 1), date(2024, 2, 29)],
    # The first timestamp falls in the America/New_York DST gap.
    "timestamp_ntz": [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 3, 30),
        datetime(2025, 2, 10),
    ],
}


def _inject_dirty_values(rng: random.Random, record: dict) -> dict:
    for field in FIELDS:
        if rng.random() < 0.06:
            record[field.name] = rng.choice(
                [None, rng.choice(_EDGE_CASE_VALUES[field.type])]
            )
    return record


def _generate_edge_case_readings(rng: random.Random) -> list[dict]:
    rows = [_inject_dirty_values(rng, _generate_valid_reading(rng)) for _ in range(900)]
    for row in rng.sample(rows, 40):
        rows += [
            dict(row),
            {**row, "arrived_at": row["arrived_at"] + timedelta(days=9)},
        ]
    rows += [
        {**row, "voltage_v": rng.choice([None, 0, 231])} for row in rng.sample(rows, 40)
    ]
    microsecond = timedelta(microseconds=1)
    rows += [
        {**dict.fromkeys(RECORD_COLUMNS), "arrived_at": START_TIME},
        make_reading(
            1, equipment_id="EQ-2", vibration_ms2=NAN, current_a=INF, power_w=-INF
        ),
        make_reading(2, equipment_id="EQ-3", vibration_ms2=INF, current_a=NAN),
        make_reading(
            3,
            equipment_id="EQ-far",
            x=2**31 - 1,
            fault_detected=1,
            ambient_temperature_c=-(2**31),
        ),
        make_reading(
            3,
            equipment_id="EQ-afar",
            x=-(2**31),
            fault_detected=1,
            external_factors="two\nlines\\",
        ),
        make_reading(
            4,
            equipment_id="EQ-mute",
            fault_detected=None,
            vibration_ms2=None,
            maintenance_cost_usd=None,
        ),
        make_reading(
            5, equipment_id="EQ-\r\nbroken\\", failure_type='#"quoted",\nbroken'
        ),
        *(
            make_reading(
                reading_time=hours_after_start(6) + n * microsecond,
                equipment_id="EQ-7",
                fault_detected=n,
            )
            for n in (-1, 0, 1)
        ),
        make_reading(
            reading_time=datetime(1969, 12, 31, 23, 59, 59, 500_000),
            equipment_id="EQ-7",
            fault_detected=1,
        ),
    ]
    rng.shuffle(rows)
    return rows


_MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    "," * 26,
    "# logger restarted",
    HEADER,
    make_csv_line()[:40],
    make_csv_line().rpartition(",")[0],
    make_csv_line() + ",",
    make_csv_line() + ",spare,0",
    make_csv_line(temperature_c="61.5", humidity_pct="40%"),
    make_csv_line(voltage_v=" 230"),
    make_csv_line(
        voltage_v="+230", current_a=" 1e1 ", power_w=".5", vibration_ms2="2."
    ),
    make_csv_line(current_a='"9,5"', sensor_id=""),
    make_csv_line(x="2147483648", y="99999999999999999999", z="-2147483648"),
    make_csv_line(reading_time="13/01/2025 10:00"),
    make_csv_line(
        vibration_ms2="98.6F",
        current_a="2d",
        power_w="0x1p3",
        last_maintenance_date="2025-1-3",
    ),
    make_csv_line(
        reading_time="2025-1-3 1:2:3", last_maintenance_date="2025-01-13 noon"
    ),
    make_csv_line(reading_time="2025-03-09 02:30:00"),
    make_csv_line(last_maintenance_date="2025-02-30"),
    make_csv_line(sensor_id='""', external_factors='"ends in a quote\\""'),
    make_csv_line(reading_time="", equipment_id=""),
    make_csv_line(equipment_id="", predictive_maintenance_trigger=""),
    make_csv_line(external_factors='"' + "long, note " * 900 + '"'),
]
_HEADER_VARIANTS = [
    HEADER,
    HEADER.upper(),
    HEADER + ",Oil Level (%)",
    HEADER.rpartition(",")[0],
    HEADER.replace("Ambient Temperature (°C)", "temperature_c"),
    '"Sensor, \\"main\\"",timestamp,, Voltage (V),"",Vibration (m/s²),vibration_ms2,',
    " ",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate small landing tables with nulls, duplicates, ties, boundary values and malformed lines."""
    rng = random.Random(seed)
    readings = _generate_edge_case_readings(rng)
    csv_lines = [
        (file_id, 0, header) for file_id, header in enumerate(_HEADER_VARIANTS, 1)
    ]
    texts = [
        make_csv_line(_inject_dirty_values(rng, _generate_valid_reading(rng)))
        for _ in range(300)
    ] + 3 * _MALFORMED_LINES
    # File 1 is header-only, file 8 has no header, and file 9 is missing from sensor_csv_files.
    csv_lines += [
        (rng.randint(2, 9), line_no, text) for line_no, text in enumerate(texts, 1)
    ]
    rng.shuffle(csv_lines)
    csv_files = [
        (1, "a.csv", hours_after_start(90)),
        (2, "a.csv", hours_after_start(0)),
        (3, "b.csv", hours_after_start(30)),
        (4, "b.csv", hours_after_start(30)),
        (5, "B.csv", hours_after_start(31)),
        (6, "c.csv", hours_after_start(32)),
        (7, "c.csv", hours_after_start(200)),
        (8, "d.csv", hours_after_start(33)),
        (10, "empty.csv", hours_after_start(100)),
    ]
    corrections = []
    targets = readings[:90] + [_generate_valid_reading(rng) for _ in range(20)]
    for change_id, target in enumerate(rng.choices(targets, k=160)):
        change = {
            **_inject_dirty_values(rng, _generate_valid_reading(rng)),
            "sensor_id": target["sensor_id"],
            "reading_time": target["reading_time"],
            "change_id": change_id,
            "changed_at": hours_after_start(600 + rng.randrange(3)),
            "change_kind": rng.choice(
                ["upsert", "upsert", "delete", "delete", "UPSERT"]
            ),
        }
        corrections += [change] * rng.choice([1, 1, 2])
    rng.shuffle(corrections)
    limits = [
        ("voltage_v", 220.0, 235.0),
        ("current_a", 0.0, None),
        ("vibration_ms2", None, None),
        ("z", None, 0.5),
        ("Voltage_V", 0.0, 1.0),
        ("failure_type", 0.0, 1.0),
    ]
    logger_readings = [
        make_reading(i / 6, sensor_id="LG-1", vibration_ms2=min(i, 20) / 8)
        for i in range(30)
    ]
    return dict(
        zip(
            SCHEMAS,
            (readings, csv_lines, csv_files, corrections, limits, logger_readings),
        )
    )
