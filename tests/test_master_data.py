"""Packaging sheets, setup attributes, product reference and profiling queries."""

import pytest

from compare import assert_matches_sql
from linepulse.operators import master_data as md
from linepulse.operators import profile
from linepulse.plans import master_data as jobs

CASES = [
    (jobs.box_formats, md.BOX_FORMATS_SQL), (jobs.leaflet_formats, md.LEAFLET_FORMATS_SQL),
    (jobs.tube_formats, md.TUBE_FORMATS_SQL), (jobs.packaging_formats, md.PACKAGING_FORMATS_SQL),
    (jobs.setup_enrichment, md.SETUP_ENRICHMENT_SQL), (jobs.product_reference, md.PRODUCT_REFERENCE_SQL),
    (jobs.hot_segment_profile, profile.HOT_SEGMENT_PROFILE_SQL),
    (jobs.dangling_references, profile.DANGLING_REFERENCES_SQL),
    (jobs.mes_input_validation, profile.MES_INPUT_VALIDATION_SQL),
    (jobs.stop_hours_by_line, profile.STOP_HOURS_BY_LINE_SQL),
    (jobs.distinct_products_lines, profile.DISTINCT_PRODUCTS_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd_root, job, sql):
    assert_matches_sql(job(spark, odd_root), sql, odd_root)


def _saved(sheet, path):
    """The sheet as an export: one Parquet file."""
    sheet.coalesce(1).write.parquet(str(path))
    return sheet.sparkSession.read.parquet(str(path))


def test_size_patterns(spark, tmp_path):
    box = spark.createDataFrame([("title", None, None, None), ("a", "x", "35x20x100", None),
                                 ("b", "x", "35 x 20 x 100", None), ("c", "x", "35,5x20x100", None),
                                 ("d", "x", None, None)], "produkt string, bezeichnung string, fs_groesse string, "
                                                          "bemerkung string")
    got = {r[0]: tuple(r[1:]) for r in md.box_formats(_saved(box, tmp_path / "box")).collect()}
    assert got == {"a": (35.0, 20.0, 100.0), "b": (None, None, None), "c": (5.0, 20.0, 100.0)}
    tube = spark.createDataFrame([("title", None), ("a", "Ø13,5x80"), ("b", "Ø13,5x80,5"), ("c", "Ø 16,0x95"),
                                  ("d", "16x")], "produkt string, tuben_groesse string")
    got = {r[0]: tuple(r[1:]) for r in md.tube_formats(_saved(tube, tmp_path / "tube")).collect()}
    assert got == {"a": (13.5, 80.0), "b": (13.5, 80.0), "c": (16.0, 95.0), "d": (None, None)}


def test_leaflet_cells_split_and_title_row_dropped(spark, tmp_path):
    sheet = spark.createDataFrame([("Title", "210x105", None), ("p1\np2\r\np3\n", "420x148", None),
                                   ("p4", "420 x 148", None)], "produkt string, pbl_groesse string, sprachen string")
    got = sorted(tuple(r) for r in md.leaflet_formats(_saved(sheet, tmp_path / "leaflet")).collect())
    assert got == [("p1", 420.0, 148.0), ("p2\r", 420.0, 148.0), ("p3", 420.0, 148.0), ("p4", None, None)]


def test_quarantine_keeps_clean_rows_unchanged(spark, small_root, tmp_path):
    from linepulse.sources.tables import read_table

    tables = {n: read_table(spark, small_root, n) for n in ("mda_state", "mda_counter", "mes_segment")}
    clean = profile.quarantine(tables, str(tmp_path / "q"))
    counts = {(r["table_name"], r["rule"]): r["bad_rows"] for r in profile.input_rule_counts(tables).collect()}
    bad_state = spark.read.parquet(str(tmp_path / "q" / "mda_state")).count()
    assert clean["mda_state"].count() + bad_state == tables["mda_state"].count()
    assert bad_state <= counts[("mda_state", "null_start")] + counts[("mda_state", "bad_duration")]
    assert set(clean["mda_state"].columns) == set(tables["mda_state"].columns)


def test_title_row_of_a_sheet_in_several_files(spark, tmp_path):
    # a made-up sheet, exported as three files
    path = str(tmp_path / "sheet")
    for part in ([("Title", None)], [("a", "1x2x3"), ("b", "4x5x6")], [("c", "7x8x9")]):
        spark.createDataFrame(part, "produkt string, fs_groesse string").coalesce(1).write.mode("append").parquet(path)
    first = min(p.name for p in (tmp_path / "sheet").glob("*.parquet"))
    lost = spark.read.parquet(f"{path}/{first}").first()["produkt"]
    kept = {r["produkt"] for r in md.without_title_row(spark.read.parquet(path).repartition(3)).collect()}
    assert kept == {"Title", "a", "b", "c"} - {lost}
