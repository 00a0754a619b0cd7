"""Hand-worked detail, control and routing cases."""
from feedloom.plans.detail import load_detail
from feedloom.sources.landing import cutoff_from_name, read_control_totals, route_files
from landing_fixtures import GOLDEN_DETAIL, landing

LOAD_TS = "2023-05-24 10:00:00"


def _by_user(rows):
    return {(r["CVE_PATRON"], r["USUARIO"]): r for r in rows}


def test_golden_detail_file(spark):
    files, lines = landing(spark, {"EACEMEX_20230524.txt": GOLDEN_DETAIL})
    rows = load_detail(files, lines, LOAD_TS).collect()
    assert len(rows) == 8
    got = _by_user(rows)
    expected = {
        ("A0000001", "USER3"): ("39", "11", "35", "11", "40"),
        ("A0000002", "USER2"): ("39", "56", "36", "56", "07"),
        ("A0000003", "USER4"): ("40", "58", "37", "54", "07"),
        ("A0000004", "USER5"): ("40", "11", "38", "11", "07"),
        ("A0000005", "USER6"): ("39", "01", "39", "01", "07"),
        ("B6", "USER7"): ("15", "01", "15", "01", "07"),
        ("B6", "USER8"): ("15", "01", "15", "01", "07"),
        ("A0000007", None): ("40", "06", "37", "06", None),
    }
    assert set(got) == set(expected)
    for key, (d, s, d_ant, s_ant, user_d) in expected.items():
        r = got[key]
        assert (r["CVE_DELEGACION"], r["CVE_SUBDELEGACION"], r["CVE_DELEGACION_ANT"], r["CVE_SUBDELEGACION_ANT"]) == (
            d, s, d_ant, s_ant)
        assert r["CVE_DELEG_USUARIO"] == user_d
        assert (r["CVE_DELEG_USUARIO_ANT"], r["CVE_SUBDEL_USUARIO_ANT"]) == (d_ant, s_ant)
        assert (r["ANIO_PERIODO"], r["MES_PERIODO"], r["ANIO_CORTE"], r["MES_CORTE"]) == ("2023", "04", "2023", "05")
        assert r["FEC_CARGA"] == r["fecha_carga"] == r["fecha_proceso"] == "2023-05-24 10:00:00.000000"


def test_line_cap_applies_before_deduplication(spark):
    files, lines = landing(spark, {"EACEMEX_20230524.txt": GOLDEN_DETAIL})
    rows = load_detail(files, lines, LOAD_TS, line_cap=2).collect()
    assert sorted(r["USUARIO"] for r in rows) == ["USER1", "USER2"]


def test_same_content_under_two_names_loads_twice(spark):
    files, lines = landing(spark, {"EACEMEX_20230524.txt": GOLDEN_DETAIL, "EACEMEX_20230524_R.txt": GOLDEN_DETAIL})
    assert load_detail(files, lines, LOAD_TS).count() == 16


def test_routing_and_cutoffs(spark):
    names = [
        "EACEMEX_20230524.txt", "EACEMEX_202305_b.TXT", "EACEMEX_2023.txt", "EACEMEX.txt",
        "eacemex_202305.txt", "CIFRAS_20230524.txt", "EACEMEX_202305.csv", "EACEMEX_202305.Txt",
        "_EACEMEX_1.txt", ".EACEMEX_2.txt",
    ]
    files, _ = landing(spark, {n: ["x"] for n in names})
    kinds = {r["file_name"]: r["kind"] for r in route_files(files).collect()}
    assert kinds == {
        "EACEMEX_20230524.txt": "detail", "EACEMEX_202305_b.TXT": "detail", "EACEMEX_2023.txt": "detail",
        "EACEMEX.txt": "control", "eacemex_202305.txt": "control", "CIFRAS_20230524.txt": "control",
    }
    cut = {r["file_name"]: (r["ANIO_CORTE"], r["MES_CORTE"]) for r in cutoff_from_name(files).collect()}
    assert cut == {
        "EACEMEX_20230524.txt": ("2023", "05"), "EACEMEX_202305_b.TXT": ("2023", "05"),
        "EACEMEX_2023.txt": ("2023", ".t"),
    }
