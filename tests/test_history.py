"""History reports on made-up published rows: boundaries and null groups."""

from feedloom import layout
from feedloom.operators.history import history_counts_by_cutoff, late_movements

SCHEMA = ", ".join(f"{c} string" for c in layout.PUBLISHED_COLUMNS)


def _row(**values):
    return tuple(values.get(c) for c in layout.PUBLISHED_COLUMNS)


def test_late_movement_boundaries(spark):
    # made-up published rows around the twelve-month boundary, and invalid parts
    rows = [
        _row(CVE_PATRON="P1", PERIODO="202205", ANIO_PERIODO="2022", MES_PERIODO="05", ANIO_CORTE="2023", MES_CORTE="05"),
        _row(CVE_PATRON="P2", PERIODO="202206", ANIO_PERIODO="2022", MES_PERIODO="06", ANIO_CORTE="2023", MES_CORTE="05"),
        _row(CVE_PATRON="P3", PERIODO="201912", ANIO_PERIODO="2019", MES_PERIODO="12", ANIO_CORTE="2023", MES_CORTE="01"),
        _row(CVE_PATRON="P4", PERIODO="000000", ANIO_PERIODO="0000", MES_PERIODO="00", ANIO_CORTE="2023", MES_CORTE="05"),
        _row(CVE_PATRON="P5", PERIODO="2019", ANIO_PERIODO="2019", MES_PERIODO=None, ANIO_CORTE="2023", MES_CORTE="05"),
        _row(CVE_PATRON="P6", PERIODO="202001", ANIO_PERIODO="2020", MES_PERIODO="01", ANIO_CORTE="2023", MES_CORTE=".t"),
        _row(CVE_PATRON="P1", PERIODO="202205", ANIO_PERIODO="2022", MES_PERIODO="05", ANIO_CORTE="2023", MES_CORTE="05"),
    ]
    got = sorted((r["CVE_PATRON"], r["months_late"]) for r in late_movements(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("P1", 12), ("P1", 12), ("P3", 37)]


def test_counts_by_cutoff_with_null_groups(spark):
    # made-up rows: a null office forms its own group; pairs with a null part are not counted
    rows = [
        _row(ANIO_CORTE="2023", MES_CORTE="05", CVE_DELEGACION_ANT="35", CVE_PATRON="A", CREDITO="1"),
        _row(ANIO_CORTE="2023", MES_CORTE="05", CVE_DELEGACION_ANT="35", CVE_PATRON="A", CREDITO="1"),
        _row(ANIO_CORTE="2023", MES_CORTE="05", CVE_DELEGACION_ANT="35", CVE_PATRON="A", CREDITO=None),
        _row(ANIO_CORTE="2023", MES_CORTE="05", CVE_DELEGACION_ANT=None, CVE_PATRON=None, CREDITO="2"),
    ]
    got = {(r[0], r[1], r[2]): (r["records"], r["employers"], r["credits"])
           for r in history_counts_by_cutoff(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("2023", "05", "35"): (3, 1, 1), ("2023", "05", None): (1, 0, 0)}
