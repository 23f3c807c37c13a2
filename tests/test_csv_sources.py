"""CSV export folders and Windows-1252 questionnaires, from small files the tests write."""

import os
from gazelake.plans.labels import import_questionnaires


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_comments_keep_line_breaks_quotes_and_spaces(spark, tmp_path):
    # Made-up comments with everything that a CSV reader can trip over.
    comments = ['a "b", c\n"a"', "   ", "caf\u00e9 \u2019\u20ac", "end\r\n\n", '"', "n/a", ","]
    header = "Response,Participant name,Total Score original,Total Score extended,Comment\n"
    quoted = ['"' + c.replace('"', '""') + '"' for c in comments]
    for k, wave in enumerate(("pre", "post")):
        _write(tmp_path / f"{wave}.csv", header + "".join(f"{2 * i + k}, p{i},,{i}.5,{q}\n" for i, q in enumerate(quoted)), "cp1252")
    rows = import_questionnaires(spark, {w: str(tmp_path / f"{w}.csv") for w in ("pre", "post")}).orderBy("response_id").collect()
    want = [None if c == "n/a" else c for c in comments for _ in "12"]
    assert [r.comment for r in rows] == want and [r.wave for r in rows] == ["pre", "post"] * len(comments)
    assert rows[2].participant == " p1" and rows[2].score_original is None and rows[2].score_extended == 1.5
