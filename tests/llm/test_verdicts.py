"""Verdicts that must not depend on language, neighbours or likeness: quality, credentials and licences."""

from __future__ import annotations

import pytest

from blotter.llm import credentials, license_scan, quality_rules

ORDINARY = {
    "Russian": "Вчера вечером мы долго гуляли по старому городу и говорили о книгах, которые читали летом. Потом пошёл дождь, и нам пришлось "
    "вернуться домой раньше, чем мы хотели.",
    "Chinese": "昨天晚上， 我们在老城里 散步了很久， 谈起夏天 读过的书。 后来下雨了， 我们只好 提前回家。 妈妈已经 做好了晚饭， 大家坐在一起 吃饭聊天。 "
    "第二天早上， 天气很好， 我们决定 去山上 看风景。 路上遇到 几位老朋友， 一起喝了茶。",
    "Portuguese": "Ontem à noite passeamos muito tempo pela cidade velha e falamos dos livros que lemos no verão. Depois começou a chover e "
    "tivemos de voltar para casa mais cedo do que queríamos.",
    "English heading": "THE HISTORY OF THE OLD TOWN AND ITS PEOPLE IN THE YEARS AFTER THE GREAT FLOOD THAT CHANGED THE SHAPE OF THE RIVER",
}
JUNK = {
    "keywords": "cheap tickets hotel deals flights booking discount offers travel insurance luggage beach resort cruise vacation packages "
    "airport transfer rental cars weekend specials luxury rooms",
    "symbols": " ".join(f"слово{i}### $$$" for i in range(30)),
}


def test_ordinary_texts_of_any_language_are_kept_and_junk_is_not(spark):
    df = spark.createDataFrame([*ORDINARY.items(), *JUNK.items()], "name string, text string")
    kept = {r.name for r in quality_rules.judge_quality(df).where("kept").select("row.name").collect()}
    assert kept == set(ORDINARY)


def test_hints_that_hold_a_secret_are_left_out_whatever_stands_before(spark):
    # Made-up credentials, none of them real.
    key = f"AKIA{'Q' * 16}"
    df = spark.createDataFrame([(1, f"token=abcdefabcdefg {key} https://db.example/?k={key} https://db.example/x")], "doc_id long, text string")
    found = credentials.find_secrets(df).first().found
    assert [(f.kind, f.start) for f in found] == [("assign", 0), ("access", 20), ("access", 63), ("endpoint", 84)]


@pytest.mark.parametrize(
    "text,names",
    [
        ("Released under the BSD License.", []),
        ("Licensed under the Mozilla License, Version 2.0.", []),
        ("This work is licensed under the GNU Lesser General Public License, version 2.1.", []),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", []),
        ("Licensed under CC BY 4.0.", ["CC-BY-4.0 short notice"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0 notice"]),
        ("Distributed under the Apache License, Version 2.0.", ["Apache-2.0 notice"]),
        (license_scan.LICENSES["BSD-2-Clause"], ["BSD-2-Clause"]),
        (license_scan.LICENSES["BSD-3-Clause"], ["BSD-3-Clause"]),
        (None, []),
    ],
)
def test_licences_are_not_taken_for_their_relatives(spark, text, names):
    df = spark.createDataFrame([(1, text, "kept")], "doc_id long, text string, found string")
    row = license_scan.find_licenses(df).first()
    assert [f.license for f in row.found] == names and row.row.found == "kept"
