import math
from pathlib import Path

from pricelab.llm import licences


def test_own_notice_comes_before_inheritance(spark, tmp_path):
    apache, mit = licences.TEMPLATES["Apache-2.0"], licences.TEMPLATES["MIT"]
    filler = "<p>the version of this work is the other</p>" * 3
    rows = [
        (1, "http://a.org/en/x/1?q=/z/", f"<title>{apache}.</title>{filler}"),
        (2, "http://a.org/en/x/2", filler), (3, "http://a.org/en/x/deep/er/3", filler + f"<b>{mit.upper()}</b>"),
        (4, "http://a.org/en/x/deep/er/4", filler), (5, "http://a.org/en/5", filler),
        (6, "http://b.org/6", f"<title>{mit}</title><script>{apache}</script>"), (7, "http://b.org/v/7", None),
        (8, None, filler), (9, "http://a.org/en/xy/9", "")]
    spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, pos int").write.parquet(
        str(tmp_path / "pages.parquet"))
    got = {r.page_id: (r.licence, r.origin, r.directory) for r in licences.page_licences(spark, str(tmp_path)).collect()}
    assert got == {
        1: ("Apache-2.0", "own", "a.org/en/x"), 2: ("Apache-2.0", "inherited", "a.org/en/x"),
        3: ("MIT", "own", "a.org/en/x/deep/er"), 4: ("Apache-2.0", "inherited", "a.org/en/x"),
        5: (None, None, None), 6: ("MIT", "own", "b.org"), 7: ("MIT", "inherited", "b.org"),
        8: (None, None, None), 9: (None, None, None)}


def licences_of(spark, folder, pages):
    """(licence, origin) by page of made-up pages (address, html), among others without a notice."""
    rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
    rows += [(1000 + i, f"http://other.org/{i}/x", f"<p>the work of a version is under this and that {i}</p>")
             for i in range(60)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(folder / "pages.parquet"))
    got = {r.page_id: (r.licence, r.origin) for r in licences.page_licences(spark, str(folder)).collect()}
    assert {got[1000 + i] for i in range(60)} == {(None, None)}
    return [got[i] for i in range(len(pages))]


def test_usual_notices_headers_and_texts_are_found(spark, tmp_path):
    text = {p.stem: p.read_text() for p in (Path(licences.__file__).parent / "licence_texts").glob("*.txt")}
    gpl = [p.format("Frob", "General Public License", "3") for p in licences.GNU_HEADER]
    cases = [
        ("MIT", "<p>Licensed under the MIT license</p>"), ("MIT", "<li>MIT License</li>"),
        ("GPL-1.0-or-later", "<p>GNU General Public License</p>"), ("BSD-3-Clause", "<p>BSD 3-Clause License</p>"),
        ("MIT", '<p>Some words. Licensed under the <a href="/l">MIT\nlicense</a>. Other words.</p>'),
        ("GPL-3.0", "".join(f"<p>{p}</p>" for p in gpl)), ("GPL-3.0", f"<!-- {' '.join(gpl)} --><p>words</p>"),
        ("Apache-2.0", f"<!--\n{licences.APACHE_HEADER[0]}\n\n{licences.APACHE_HEADER[1]}\n-->"),
        ("MIT", "<p>" + text["MIT"].split("\n\n")[0] + "</p>")]
    cases += [(name, f"<title>Legal</title><pre>{own}</pre>") for name, own in sorted(text.items())]
    cases += [(name, "<h1>Terms</h1>" + "".join(f"<p>{p}</p>" for p in text[name].split("\n\n")) + "<p>contact us</p>" * 3)
              for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")]
    got = licences_of(spark, tmp_path, [(f"http://a{i}.org/x", html) for i, (_, html) in enumerate(cases)])
    assert got == [(name, "own") for name, _ in cases]


def test_no_restriction_is_dropped(spark, tmp_path):
    affero = [p.format("Frob", "Affero General Public License", "3") for p in licences.GNU_HEADER]
    cases = [
        ("AGPL-3.0", "".join(f"<p>{p}</p>" for p in affero)), ("AGPL-3.0", f"<p>{affero[0]}</p>"),
        ("AGPL-3.0", "<p>Licensed under the GNU Affero General Public License, version 3</p>"),
        ("CC-BY-ND-4.0", "<p>Licensed under CC BY-ND 4.0</p>"), ("CC-BY-NC-SA-4.0", "<p>Licensed under CC BY-NC-SA 4.0</p>"),
        ("CC-BY-NC-ND-4.0", "<p>This work is licensed under CC BY-NC-ND 4.0.</p>"), ("CC-BY-4.0", "<p>Licensed under CC BY 4.0</p>"),
        (None, "<p>Licensed under CC BY 3.0</p>"), (None, "<p>Licensed under the GNU General Public License, version 4</p>")]
    got = licences_of(spark, tmp_path, [(f"http://a{i}.org/x", html) for i, (_, html) in enumerate(cases)])
    assert [licence for licence, _ in got] == [licence for licence, _ in cases]


def test_similarities_equal_plain_cosines(spark):
    texts = ["licensed under the mit license", "the mit license of 2 works", "released under some license",
             "mit mit license", "a sentence of other words", "use under cc by nc 4 0", ""]
    templates = [("MIT", "MIT License", 1), ("MIT", "Licensed under the MIT License", 1), ("CC-BY-4.0", "CC BY 4.0", 1)]
    units = spark.createDataFrame([(i, 0, 0, t.split()) for i, t in enumerate(texts)],
                                  "key long, pos int, unit int, terms array<string>")
    weights = {t: 1.0 + len(t) for _, text, _ in templates for t in licences.template_terms(text)}
    vectors = [licences.unit_vector(text, weights) for _, text, _ in templates]
    got = {r.key: (r.licence, round(r.similarity, 9)) for r in licences.match_notices(units, templates, vectors, weights, 3.0, 0.5).collect()}
    expected = {}
    for i, text in enumerate(texts):
        own = text.split()
        x = {t: own.count(t) * weights.get(t, 3.0) for t in own}
        for template, vector in zip(templates, vectors):
            marks = [sum(map(own.count, group)) for group in licences.MARKS]
            if x and all(a <= b for a, b in zip(marks, licences.allowed_marks(template))):
                cosine = sum(x.get(t, 0) * w for t, w in vector.items()) / math.hypot(*x.values())
                if cosine >= 0.5 and cosine > expected.get(i, ("", 0))[1]:
                    expected[i] = template[0], round(cosine, 9)
    assert got == expected and len(got) >= 3


def test_texts_are_moved_once(spark):
    units = spark.createDataFrame([(1, 0, 0, ["mit", "license"])], "key long, pos int, unit int, terms array<string>")
    found = licences.match_notices(units, [("MIT", "MIT License", 1)], [{"mit": 0.8, "license": 0.6}],
                                   {"mit": 2.0, "license": 1.5}, 3.0)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_licence_files_are_known_by_name_or_whole_text(spark, tmp_path):
    text = (Path(licences.__file__).parent / "licence_texts" / "MIT.txt").read_text()
    notice, plain = "<title>Our site</title><p>Licensed under CC BY 4.0</p>", "<p>words</p>"
    assert licences_of(spark, tmp_path, [
        ("http://a.org/license.html", notice), ("http://a.org/en/1", plain),
        ("http://b.org/v/COPYING?raw=1", notice), ("http://b.org/v/w/1", plain), ("http://b.org/1", plain),
        ("http://c.org/legal", f"<title>Legal</title><p>{text}</p>"), ("http://c.org/1", plain),
        ("http://d.org/license/", notice), ("http://d.org/1", plain),
        ("http://e.org/about", notice), ("http://e.org/1", plain)]) == [
        ("CC-BY-4.0", "own"), ("CC-BY-4.0", "inherited"), ("CC-BY-4.0", "own"), ("CC-BY-4.0", "inherited"), (None, None),
        ("MIT", "own"), ("MIT", "inherited"), ("CC-BY-4.0", "own"), ("CC-BY-4.0", "inherited"),
        ("CC-BY-4.0", "own"), (None, None)]


def test_lines_without_needed_terms_cannot_match():
    vector = {"apache": 0.8, "license": 0.5, "the": 0.33166}
    assert licences.needed_terms(vector, 0.8) == ["apache"]
    assert licences.needed_terms(vector, 0.5) == ["apache", "license"]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert licences.page_licences(spark, str(tmp_path)).count() == 0
