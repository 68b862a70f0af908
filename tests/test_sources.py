"""Readers of text inputs and the partitioned log writer."""

from __future__ import annotations

from support import make_log

from adlens.sources.dictionaries import read_app_dict, read_stop_words
from adlens.sources.log_text import write_log


def test_app_dictionary_text_file(spark, tmp_path):
    path = tmp_path / "apps.tsv"
    # Made-up dictionary lines: a header, a short line, a blank ID, a repeat and a trailing field.
    path.write_text("\n".join([
        "rank\tname\tcategory\turl\tappid",
        "1\tShort\tx",
        "2\tBlank\tc\tu\t \t",
        "3\tBeta\tc\tu\tcom.example.a",
        "4\tAlpha\tc\tu\tcom.example.a",
        "5\tGamma\tc\tu\tcom.example.b\tv1\t",
    ]) + "\n", encoding="utf-8")
    got = sorted(tuple(r) for r in read_app_dict(spark, str(path)).collect())
    assert got == [("appid", "name"), ("com.example.a", "Beta"), ("com.example.b", "Gamma")]
    swapped = sorted(tuple(r) for r in read_app_dict(spark, str(path), id_field=1, name_field=4).collect())
    assert ("Beta", "com.example.a") in swapped and ("Blank", " ") in swapped


def test_stop_word_text_file(spark, tmp_path):
    path = tmp_path / "stop.txt"
    path.write_text("the\nThe\nthe \nthe\n\n的\n", encoding="utf-8")
    words = sorted(r["word"] for r in read_stop_words(spark, str(path)).collect())
    assert words == ["", "The", "the", "the ", "的"]


def test_log_written_by_partition(spark, tmp_path):
    log = make_log(spark, [dict(sessionid="a", provincename="云南省"), dict(sessionid="b", provincename="湖南省")])
    out = tmp_path / "log"
    write_log(log, str(out), partition_by=["provincename"])
    assert sorted(p.name for p in out.iterdir() if p.is_dir()) == ["provincename=云南省", "provincename=湖南省"]
    back = spark.read.parquet(str(out)).where("provincename = '云南省'")
    assert [r["sessionid"] for r in back.collect()] == ["a"]
