"""CSV record parsing on small made-up export files (track values are invented for the test)."""

from pyspark.sql import functions as F

from platter.plans.exports import export_rows, quarantined
from platter.sources.tables import EXPORT_TEXT_SCHEMA

HEADER_A = ",track_id,artists,album_name,track_name,popularity,duration_ms,explicit,danceability,energy,key,loudness,mode,speechiness,acousticness,instrumentalness,liveness,valence,tempo,time_signature,track_genre"
HEADER_B = "Unnamed: 0,Track Id,Artists,Album Name,Track Name,Popularity,Duration Ms,Explicit,Danceability,Energy,Key,Loudness,Mode,Speechiness,Acousticness,Instrumentalness,Liveness,Valence,Tempo,Time Signature,Track Genre,Unnamed: 21"
TAIL = "0.5,0.6,1,-5.5,1,0.05,0.1,0.0,0.1,0.4,120.5,4,pop"


def _export(spark, rows):
    return spark.createDataFrame([(i, f, n, t) for i, (f, n, t) in enumerate(rows)], EXPORT_TEXT_SCHEMA)


def test_parse_and_quarantine(spark):
    rows = [
        ("a.csv", 0, HEADER_A),
        ("a.csv", 1, f'7,id1,"Ana, Bo","Live, ""Best""","two\nlines",50,1000,True,{TAIL}'),
        ("a.csv", 2, ""),
        ("a.csv", 3, f'8,id2,Cy,"unclosed,40,1000,False,{TAIL}'),
        ("a.csv", 4, "9,id3,Cy,Solo,Eta,41,1000,False"),
        ("a.csv", 5, f"10,id4,Cy,Solo,Eta,forty,1000,maybe,{TAIL}"),
        ("a.csv", 6, f"11,id5,N/A,,NA,42,1000,f,{TAIL}"),
        ("b.csv", 0, HEADER_B),
        ("b.csv", 1, f"0,id6, Zoe ,Hits,Theta,60,2000,yes,{TAIL},"),
    ]
    df = _export(spark, rows)
    good = {(r["file_name"], r["record_no"]): r for r in export_rows(df).collect()}
    assert set(good) == {("a.csv", 1), ("a.csv", 5), ("a.csv", 6), ("b.csv", 1)}
    first = good[("a.csv", 1)]
    assert (first["artists"], first["album_name"], first["track_name"]) == ("Ana, Bo", 'Live, "Best"', "two\nlines")
    assert first["row_ord"] == 7 and first["explicit"] is True and first["tempo"] == 120.5
    assert good[("a.csv", 5)]["popularity"] is None and good[("a.csv", 5)]["explicit"] is None
    assert good[("a.csv", 6)]["artists"] is None and good[("a.csv", 6)]["album_name"] is None
    assert good[("b.csv", 1)]["artists"] == " Zoe " and good[("b.csv", 1)]["track_genre"] == "pop"
    reasons = {(r["file_name"], r["record_no"]): r["reason"] for r in quarantined(df).collect()}
    assert reasons == {
        ("a.csv", 2): "empty",
        ("a.csv", 3): "bad_quoting",
        ("a.csv", 4): "field_count",
        ("a.csv", 5): "bad_value",
    }
    assert export_rows(df).where(F.col("file_name") == "b.csv").columns[:3] == ["file_name", "record_no", "row_ord"]


def test_number_suffixes_and_line_breaks_after_quotes(spark):
    quoted = HEADER_A.count(",")
    rows = [
        ("a.csv", 0, HEADER_A),
        ("a.csv", 1, f"1,id1,Cy,Solo,Eta,1.5d,1000,True,{TAIL}"),
        ("a.csv", 2, f'2,id2,Cy,Solo,Eta,40,1000,True,{TAIL[:-3]}"pop"\n'),
        ("a.csv", 3, f"3,id3,Cy,Solo,Eta,40,1000,True,0.5f{TAIL[3:]}"),
        ("a.csv", 4, f"4,id4,Cy,Solo,Eta, 40,1000,True,-5e-1{TAIL[3:]}"),
    ]
    assert all(t.count(",") == quoted for _, _, t in rows)
    df = _export(spark, rows)
    reasons = {r["record_no"]: r["reason"] for r in quarantined(df).collect()}
    assert reasons == {1: "bad_value", 2: "bad_quoting", 3: "bad_value"}
    good = {r["record_no"]: (r["popularity"], r["danceability"]) for r in export_rows(df).collect()}
    assert good == {1: (None, 0.5), 3: (40, None), 4: (40, -0.5)}
