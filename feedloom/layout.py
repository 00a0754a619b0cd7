"""Record layouts, published column order and the office crosswalk of the movement feed.

These are the preset values of the movement-file load.  Every operator takes them as
parameters, so another feed only needs another preset.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """One fixed-width field: a name, a 1-based start character and a length in characters."""

    name: str
    start: int
    length: int


# The 71-character detail record: field name, 1-based start, length.
DETAIL_LAYOUT: tuple[Field, ...] = (
    Field("CVE_PATRON", 1, 8),
    Field("CVE_MODALIDAD", 9, 2),
    Field("PERIODO", 11, 6),
    Field("CREDITO", 17, 9),
    Field("FEC_MOVTO", 26, 10),
    Field("TIPO_REGISTRO", 36, 2),
    Field("FEC_CAPTURA", 38, 10),
    Field("CVE_DELEGACION", 48, 2),
    Field("CVE_SUBDELEGACION", 50, 2),
    Field("CVE_DELEG_USUARIO", 52, 2),
    Field("CVE_SUBDEL_USUARIO", 54, 2),
    Field("USUARIO", 56, 8),
    Field("HORA_CAPTURA", 64, 8),
)

RECORD_LENGTH = 71

DETAIL_FIELDS: tuple[str, ...] = tuple(f.name for f in DETAIL_LAYOUT)

# The record key: the first nine fields, i.e. characters 1-51 of the line.
KEY_FIELDS: tuple[str, ...] = DETAIL_FIELDS[:9]
KEY_LENGTH = 51

# Column order of the published record; history tables take columns by position.
PUBLISHED_COLUMNS: tuple[str, ...] = (
    "CVE_DELEGACION", "CVE_DELEGACION_ANT", "PERIODO", "CVE_SUBDELEGACION",
    "CVE_SUBDELEGACION_ANT", "CVE_PATRON", "CVE_MODALIDAD", "CREDITO", "FEC_MOVTO",
    "TIPO_REGISTRO", "FEC_CAPTURA", "FEC_CARGA", "CVE_DELEG_USUARIO", "CVE_SUBDEL_USUARIO",
    "CVE_DELEG_USUARIO_ANT", "CVE_SUBDEL_USUARIO_ANT", "USUARIO", "HORA_CAPTURA",
    "ANIO_PERIODO", "MES_PERIODO", "ANIO_CORTE", "MES_CORTE", "fecha_carga", "fecha_proceso",
)

# The three columns that carry the batch load time.
LOAD_TIME_COLUMNS: tuple[str, ...] = ("FEC_CARGA", "fecha_carga", "fecha_proceso")

# Published columns other than the load-time columns.
DATA_COLUMNS: tuple[str, ...] = tuple(c for c in PUBLISHED_COLUMNS if c not in LOAD_TIME_COLUMNS)


@dataclass(frozen=True)
class OfficeRule:
    """Offices renamed over time: a delegation and its subdelegations map to earlier codes.

    ``earlier_subdelegation`` of ``None`` keeps the subdelegation unchanged.
    """

    delegation: str
    subdelegations: tuple[str, ...]
    earlier_delegation: str
    earlier_subdelegation: str | None = None


# Office crosswalk: (delegation, subdelegations) -> earlier delegation [, earlier subdelegation].
# Codes are compared exactly, untrimmed; any other pair keeps its own codes.
OFFICE_CROSSWALK: tuple[OfficeRule, ...] = (
    OfficeRule("39", ("11", "16", "54"), "35"),
    OfficeRule("39", ("56", "57"), "36"),
    OfficeRule("40", ("01", "06"), "37"),
    OfficeRule("40", ("58",), "37", "54"),
    OfficeRule("40", ("11", "54"), "38"),
)

# Landing conventions of the movement feed.
LANDING_FOLDER = "/data/landing/movtos/"
DETAIL_PREFIX = "EACEMEX"
CONTROL_COUNT_LABEL = "REG. ESC EN ARCH   :"
CONTROL_COUNT_LINE = 4
TEXT_EXTENSIONS: tuple[str, ...] = (".txt", ".TXT")

# Text layout of every load-time column: microsecond precision.
LOAD_TIME_FORMAT = "%Y-%m-%d %H:%M:%S.%f"
