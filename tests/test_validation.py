"""Upload validation on re-typed sample files and made-up uploads."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.operators import validation as v

UPLOAD_SCHEMA = (
    "upload_id bigint, file_name string, target_store int, received_at timestamp, line_no int, value string"
)

# Small example upload files with known faults (store 111 is a registered
# custom store); the contents are test data, not real tickets.
FILES = {
    1: ("111_valido_ejemplo.csv", 111, [
        "2013-01-15|111|5001|21 5 189", "2013-01-16|111|5002|395", "2013-01-17|111|5003|126 39 10",
        "2013-01-18|111|5004|4 16 26", "2013-01-19|111|5005|65 48 108", "2013-01-20|111|5006|114 142",
        "2013-01-21|111|5007|7 51 4 28", "2013-01-22|111|5008|4 17 89", "2013-01-23|111|5009|114 9 3",
        "2013-01-24|111|5010|51 4 21",
    ]),
    2: ("111_error_tienda_incorrecta.csv", 111, [
        "2013-01-15|111|5001|21 5", "2013-01-16|111|5002|395", "2013-01-17|102|5003|126 39",
        "2013-01-18|111|5004|4 16", "2013-01-19|111|5005|65 48", "2013-01-20|103|5006|114",
        "2013-01-21|111|5007|7 51", "2013-01-22|111|5008|4 17", "2013-01-23|111|5009|114 9",
        "2013-01-24|111|5010|51 4",
    ]),
    3: ("111_error_formato.csv", 111, [
        "fecha|tienda|cliente|productos", "2013-01-15|111|5001|21 5", "2013-99-40|111|5002|395",
        "2013-01-17|111|abc|126", "2013-01-18|111|5004|",
    ]),
    4: ("102_append_valido.csv", 102, [
        "2013-03-15|102|99001|5 10", "2013-03-16|102|99002|3 8 12", "2013-03-17|102|99001|5 10 20",
    ]),
    5: ("102_append_errores.csv", 102, [
        "fecha|tienda|cliente|productos", "2013-03-15|103|1|5 10", "2013-13-01|102|2|5",
        "2013-03-15|102|x|8", "2013-03-15|102|3|",
    ]),
    6: ("102_error_tienda_incorrecta.csv", 102, [
        "2013-01-15|102|5001|20 3 1", "2013-01-16|103|5002|21 5", "2013-01-17|102|5003|1 2 3",
        "2013-01-18|110|5004|4 16", "2013-01-19|102|5005|10 11",
    ]),
    # Made-up uploads for the file-level rules and the error cap.
    7: ("mixed.csv", None, ["2013-01-15|102|1|5", "2013-01-15|103|1|5"]),
    8: ("blank.csv", None, ["   ", "\r"]),
    9: ("unregistered.csv", 131, ["2013-01-15|131|1|5"]),
    10: ("noid.csv", None, ["nothing here", "x|tienda"]),
    11: ("capped.csv", 102, [f"2013-01-{d:02d}|102|{d}|99" for d in range(1, 21)] + ["2013-01-21|102|5|5"]),
    12: ("inferred.csv", None, ["2013-01-15|+0111|1|5\r", "", "2013-01-16|111|2|7"]),
}


@pytest.fixture(scope="module")
def checks(spark):
    rows = []
    for uid, (name, target, content) in FILES.items():
        for i, line in enumerate(content, start=1):
            rows.append((uid, name, target, dt.datetime(2024, 1, 1, 0, 0, uid), i, line))
    uploads = spark.createDataFrame(rows, UPLOAD_SCHEMA)
    registered = spark.createDataFrame([(s,) for s in (102, 103, 107, 110, 111)], "id_tienda int")
    inferred = v.infer_store(uploads, registered)
    checked = v.validate_lines(uploads, inferred)
    report = v.validation_report(inferred, checked)
    errors = v.validation_error_list(inferred, checked, report)
    return {
        "uploads": uploads,
        "inferred": {r.upload_id: r for r in inferred.collect()},
        "checked": checked,
        "report": {r.upload_id: r for r in report.collect()},
        "errors": errors,
    }


def _errors(checks, uid):
    rows = checks["errors"].where(f"upload_id = {uid}").orderBy("pos").collect()
    return [(r.codigo, r.linea) for r in rows]


def test_reports_of_sample_files(checks):
    rep = checks["report"]
    summary = {u: (r.ok, r.lineas_validas, r.lineas_totales, r.n_errores) for u, r in rep.items()}
    assert summary[1] == (True, 10, 10, 0)
    assert summary[2] == (False, 8, 10, 3)
    assert summary[3] == (False, 1, 5, 5)
    assert summary[4] == (True, 3, 3, 0)
    assert summary[5] == (False, 0, 5, 6)
    assert summary[6] == (False, 3, 5, 3)


def test_error_lists_in_order(checks):
    assert _errors(checks, 3) == [
        ("low_valid_ratio", None), ("header", 1), ("bad_date", 3), ("client_not_numeric", 4), ("no_items", 5),
    ]
    assert _errors(checks, 2) == [("low_valid_ratio", None), ("wrong_store", 3), ("wrong_store", 6)]
    assert _errors(checks, 5)[1:] == [
        ("header", 1), ("wrong_store", 2), ("bad_date", 3), ("client_not_numeric", 4), ("no_items", 5),
    ]
    assert _errors(checks, 1) == []


def test_file_level_refusals(checks):
    inf, rep = checks["inferred"], checks["report"]
    assert (inf[7].estado, inf[7].tiendas, inf[7].tienda) == ("several_stores", [102, 103], None)
    assert inf[8].estado == "empty_file" and rep[8].lineas_totales == 0
    assert inf[9].estado == "store_not_registered" and rep[9].lineas_totales == 0
    assert inf[10].estado == "no_store" and rep[10].lineas_totales == 2
    assert (rep[7].ok, rep[7].n_errores, rep[7].lineas_validas) == (False, 1, 0)
    assert _errors(checks, 7) == [("several_stores", None)]


def test_inferred_store_and_blank_lines(checks):
    inf, rep = checks["inferred"], checks["report"]
    assert (inf[12].estado, inf[12].tienda, inf[12].tiendas) == ("ok", 111, [111])
    assert (rep[12].ok, rep[12].lineas_totales) == (True, 2)
    ns = sorted((r.line_no, r.n) for r in checks["checked"].where("upload_id = 12").collect())
    assert ns == [(1, 1), (3, 2)]


def test_error_cap(checks):
    errs = _errors(checks, 11)
    assert errs[0] == ("low_valid_ratio", None)
    assert [c for c, _ in errs[1:16]] == ["category_out_of_range"] * 15
    assert errs[-1] == ("more_omitted", None) and len(errs) == 17
    # the walk stopped at line 15: the valid line 21 was never reached
    assert checks["report"][11].lineas_validas == 0


def test_accepted_and_quarantined_lines(spark, checks):
    rep_df = spark.createDataFrame(list(checks["report"].values()))
    accepted = v.accepted_lines(checks["uploads"], rep_df)
    got = sorted((r.upload_id, r.line_no, r.linea) for r in accepted.collect())
    assert {u for u, _, _ in got} == {1, 4, 12}
    assert (12, 1, "2013-01-15|+0111|1|5") in got
    q = v.quarantine_lines(checks["uploads"], checks["checked"], rep_df, checks["errors"])
    qrows = {(r.upload_id, r.line_no): r for r in q.collect()}
    assert qrows[(3, 2)].motivo == "low_valid_ratio" and qrows[(3, 2)].errores == []
    assert qrows[(3, 3)].errores == ["bad_date"]
    assert qrows[(7, 1)].motivo == "several_stores"
    assert not any(u in (1, 4, 12) for u, _ in qrows)


def test_append_positions_follow_arrival(spark):
    accepted = spark.createDataFrame(
        [
            (2, 111, 1, dt.datetime(2024, 1, 2), "b1"),
            (1, 111, 1, dt.datetime(2024, 1, 1), "a1"),
            (1, 111, 3, dt.datetime(2024, 1, 1), "a2"),
            (3, 140, 1, dt.datetime(2024, 1, 3), "c1"),
        ],
        "upload_id bigint, tienda int, line_no int, received_at timestamp, linea string",
    )
    text = spark.createDataFrame([("111_Tran.csv", 7, "x"), ("111_Tran.csv", 9, "y")], "source_file string, line_no bigint, value string")
    got = sorted(tuple(r) for r in v.append_positions(accepted, text).collect())
    assert got == [
        ("111_Tran.csv", 10, "a1", 1), ("111_Tran.csv", 11, "a2", 1), ("111_Tran.csv", 12, "b1", 2),
        ("140_Tran.csv", 1, "c1", 3),
    ]
