"""Declared schemas of the raw extracts and of the published reports.

Every column is nullable and no key is assumed unique. Identifiers are text so
that leading zeros survive; money is DECIMAL(18,2); times are zone-less.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    name = name.upper()
    if name.startswith("DECIMAL("):
        precision, scale = name[len("DECIMAL("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _TYPES[name]


def _schema(spec: str) -> T.StructType:
    """A nullable schema from `name TYPE, name TYPE, ...`."""
    fields = []
    for part in spec.split(", "):
        name, dtype = part.strip().split(" ")
        fields.append(T.StructField(name, _type(dtype), True))
    return T.StructType(fields)


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "outlets": _schema(
        "nopd STRING, npwpd STRING, nama_objek_usaha STRING, alamat STRING, kode_sudin STRING, "
        "kode_jenis_usaha STRING, status_live INT"
    ),
    "taxpayers": _schema("npwpd STRING, nama_wajib_pajak STRING"),
    "agents": _schema(
        "nopd STRING, latitude STRING, longitude STRING, status_agent INT, "
        "last_status TIMESTAMP_NTZ, last_data TIMESTAMP_NTZ"
    ),
    "registry_resto": _schema("nopd STRING, iphost STRING, longitude STRING, latitude STRING, active STRING"),
    "registry_parking": _schema("nopd STRING, iphost STRING, longitude STRING, latitude STRING, active STRING"),
    "registry_entertainment": _schema(
        "nopd STRING, iphost STRING, longitude STRING, latitude STRING, active STRING"
    ),
    "outlet_summary": _schema(
        "nopd STRING, period INT, sum_trx BIGINT, sum_omset DECIMAL(18,2), sum_pajak DECIMAL(18,2), "
        "lastupdate_today TIMESTAMP_NTZ"
    ),
    "debits": _schema(
        "sspd_id BIGINT, nop STRING, status INT, transactionamount DECIMAL(18,2), masapajak STRING, "
        "tahunpajak STRING, trx_time TIMESTAMP_NTZ"
    ),
    "adjustments": _schema(
        "adjust_id BIGINT, nopd STRING, period INT, amount_adjust DECIMAL(18,2), keterangan STRING"
    ),
    "payments": _schema(
        "payment_id BIGINT, nopd STRING, period INT, setoran_pajak DECIMAL(18,2), paid_at TIMESTAMP_NTZ"
    ),
    "outlet_changes": _schema(
        "change_id BIGINT, nopd STRING, npwpd STRING, nama_objek_usaha STRING, alamat STRING, kode_sudin STRING, "
        "kode_jenis_usaha STRING, status_live INT, changed_at TIMESTAMP_NTZ"
    ),
    "device_updates": _schema(
        "update_id BIGINT, nopd STRING, active_at TIMESTAMP_NTZ, trx BIGINT, omset DECIMAL(18,2), errors INT, "
        "received_at TIMESTAMP_NTZ"
    ),
    "published_locations": _schema(
        "nopd STRING, npwpd STRING, nama_objek_usaha STRING, alamat STRING, latitude STRING, longitude STRING, "
        "kode_sudin STRING, status INT, status_live INT, ipaddress STRING, last_status TIMESTAMP_NTZ, keterangan STRING"
    ),
}

# The three device registries, one per sector system (there is no hotel registry).
REGISTRY_TABLES = ("registry_resto", "registry_parking", "registry_entertainment")

AUTODEBIT = _schema(
    "nopd STRING, status INT, autodebet_1 DECIMAL(28,2), autodebet_2 DECIMAL(28,2), "
    "autodebet_3 DECIMAL(28,2), masapajak STRING, tahunpajak STRING, created_at TIMESTAMP_NTZ, "
    "updated_at TIMESTAMP_NTZ"
)

LOCATIONS = _schema(
    "nopd STRING, npwpd STRING, nama_objek_usaha STRING, alamat STRING, latitude STRING, "
    "longitude STRING, kode_sudin STRING, status INT, status_live INT, ipaddress STRING, "
    "last_status TIMESTAMP_NTZ, keterangan STRING"
)

OFFLINE = _schema(
    "nopd STRING, npwpd STRING, nama_objek_usaha STRING, nama_wajib_pajak STRING, alamat STRING, "
    "kode_sudin STRING, jenis_usaha STRING, jenis_penarikan STRING, ipaddress STRING, keterangan STRING, "
    "status STRING, last_availability TIMESTAMP_NTZ, last_reliable TIMESTAMP_NTZ, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)

COLLECTION = _schema(
    "nopd STRING, nama_objek_pajak STRING, kode_sudin STRING, trx1 BIGINT, omset1 DECIMAL(18,2), "
    "trx2 BIGINT, omset2 DECIMAL(38,2), trx3 BIGINT, omset3 DECIMAL(18,2), setoran DECIMAL(38,2), "
    "masapajak INT, tahunpajak INT, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)

PROGRESS = _schema(
    "nopd STRING, nama_objek_pajak STRING, kode_sudin STRING, trx1 BIGINT, omset1 DECIMAL(18,2), "
    "pajak1 DECIMAL(18,2), trx2 BIGINT, omset2 DECIMAL(18,2), pajak2 DECIMAL(18,2), trx3 BIGINT, "
    "omset3 DECIMAL(18,2), pajak3 DECIMAL(18,2), masapajak INT, tahunpajak INT, "
    "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
)

CLEAN_SUMMARY = _schema(
    "nopd STRING, period INT, sum_trx BIGINT, sum_omset DECIMAL(18,2), sum_pajak DECIMAL(18,2), "
    "lastupdate_today TIMESTAMP_NTZ, conflict BOOLEAN"
)

CLEAN_LEDGER = _schema(
    "sspd_id BIGINT, nop STRING, status INT, transactionamount DECIMAL(18,2), period INT, "
    "trx_time TIMESTAMP_NTZ, is_late BOOLEAN"
)

DEBIT_TOTALS = _schema(
    "nopd STRING, period INT, outcome INT, attempts BIGINT, amount DECIMAL(28,2), late_attempts BIGINT"
)

ACTIVITY = _schema("nopd STRING, last_activity TIMESTAMP_NTZ, fresh INT")

LATEST_ACTIVITY = _schema("nopd STRING, last_activity TIMESTAMP_NTZ")


def with_leading(field: str, dtype: str, schema: T.StructType) -> T.StructType:
    """The schema with one column put in front, as history tables carry their run key first."""
    return T.StructType([*_schema(f"{field} {dtype}").fields, *schema.fields])
