"""CSV exports in, typed records out."""

from __future__ import annotations

import csv

import pytest

from rostra.operators import ingest
from rostra.sources import tables


def test_csv_export_round_trip(spark, tmp_path):
    # A made-up export with padded headers, quoted commas, markers and lists.
    path = tmp_path / "export.csv"
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(["ID", " Partnership  Organization Name ", "DWR Division/ Office/ Branch",
                    "Science and Technology Fields", "Main DWR Point of Contact", "Extra Column"])
        w.writerow(["1", '["Blue Creek Group", "Delta, Inc."]', "Flood Ops", "['Hydrology', 'Ecology']", " Okafor, Dana@WRA ", "x"])
        w.writerow(["2.0", "Plain Org", "N/A", "", "NA", "line one\nline two"])
        w.writerow(["TBD", "[]", "['Ops']", "[ ' A ' , '' ]", "", ""])
    raw = tables.read_csv_export(spark, str(path), export_id=7)
    assert "Extra Column" in raw.columns
    rec = {r.line_no: r for r in ingest.clean_records(raw).collect()}
    assert rec[1].id == 1 and rec[1].orgs == ["Blue Creek Group", "Delta, Inc."] and rec[1].contact == "Okafor, Dana@WRA"
    assert rec[1].fields == ["Hydrology", "Ecology"] and rec[1].export_id == 7
    assert rec[2].id == 2 and rec[2].orgs == ["Plain Org"] and rec[2].division is None and rec[2].fields == []
    assert rec[3].id is None and rec[3].orgs == [] and rec[3].division == "['Ops']" and rec[3].fields == ["A"]


def test_csv_suffix_and_missing_file(spark, tmp_path):
    with pytest.raises(ValueError):
        tables.read_csv_export(spark, str(tmp_path / "export.xlsx"))
    with pytest.raises(FileNotFoundError):
        tables.read_csv_export(spark, str(tmp_path / "missing.CSV"))


def test_lines_are_counted_through_the_files_of_an_export(spark, tmp_path):
    folder = tmp_path / "exports.csv" / "export_id=3"
    folder.mkdir(parents=True)
    (folder / "part-0.csv").write_text('ID,Description of Partnership Activity\n1,"two\nlines"\n2,a\n')
    (folder / "part-1.csv").write_text("ID,Description of Partnership Activity\n" + "".join(f"{i},b\n" for i in range(3, 40)))
    found = tables.read_csv_export(spark, str(tmp_path / "exports.csv")).where("export_id = 3").collect()
    assert sorted((r.line_no, int(r.id)) for r in found) == [(i, i) for i in range(1, 40)]


def test_taxonomy_csv(spark, tmp_path):
    from rostra.operators import taxonomy as tax

    # A made-up taxonomy sheet with a stray unnamed column and a blank line.
    path = tmp_path / "taxonomy.csv"
    path.write_text(
        "1st Level (Science Category),2nd Level (Science Field),Description,\r\n"
        "Hydrology,Snowpack ,About snow,\r\n"
        " Ecology,Fish Passage,About fish,3\r\n"
        ",,,\r\n",
        encoding="utf-8",
    )
    rows = tables.read_csv_taxonomy(spark, str(path))
    assert [tuple(r) for r in tax.catalog(rows).orderBy("line_no").collect()] == [
        (2, "Hydrology", "Snowpack"),
        (3, "Ecology", "Fish Passage"),
    ]
