"""Classifiers, duplicate search, benchmark overlap, boilerplate, language and mixing on small corpora."""

import math
import random
import re
from collections import Counter

import pytest
from documents import COMMON, ODD_TEXTS, SCHEMA, alnum_words, ascii_lower, blank_words, frame
from pyspark.sql import functions as F

from termsync.llm import benchmark_overlap, boilerplate, language, mixing, near_duplicates, quality, toxicity
from termsync.llm.text import stored

WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "me", "lo", "sa", "ne") for b in ("dor", "min", "val", "tes", "gar", "lup")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "ar", "en"]) for _ in range(n))


def test_toxicity_on_held_out_texts(spark):
    # "snarf" words stand for insults; they are made up for the test.
    rows = [(i, prose(i, 60) + (f" snarf{'aeiou'[i % 5]}" if i % 4 == 0 else "")) for i in range(400)]
    docs = frame(spark, rows + [(900, None), (901, ""), (None, "snarfe")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, label int")
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), ["doc_id"]).collect()
    assert len(found) == 403 and all(0 <= r["score"] <= 1 for r in found)
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in found if r["doc_id"] in range(300, 400))


def test_quality_on_held_out_texts_and_without_labels(spark):
    rows = [(i, prose(i, 50).replace(" ", " ## " if i % 5 == 0 else " ")) for i in range(300)]
    docs = frame(spark, rows + [(900, None)])
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id long, label int")
    found = quality.score_quality(docs, quality.fit_quality(docs, labels), ["doc_id"]).collect()
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 5 > 0) for r in found if r["doc_id"] in range(200, 300))
    none = quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0)), ["doc_id"])
    assert none.filter("score = 0.5").count() == 301


def shingles(text):
    words = blank_words(ascii_lower(text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize(("percent", "banded"), [(80, True), (85, True), (85, False)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, percent, banded):
    if not banded:  # whatever the search by bands misses is still found
        search = near_duplicates.candidate_pairs
        monkeypatch.setattr(near_duplicates, "candidate_pairs", lambda *args: search(*args).limit(0))
    rng, texts = random.Random(3), list(ODD_TEXTS)
    for family in range(6):
        base = prose(family + 50, 150).split()
        for copy in range(12):
            words = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 6, 12])):
                words[rng.randrange(len(words))] = f"edit{family}x{copy}"
            texts.append(" ".join(words))
    texts += texts[-3:]
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(frame(spark, enumerate(texts)), percent).collect()}
    assert [got[i]["n_shingles"] for i in got] == [len(sets[i]) for i in got]
    assert {i: r["component_id"] for i, r in got.items()} == dict(enumerate(group))
    kept = near_duplicates.without_near_duplicates(frame(spark, [*enumerate(texts), (0, texts[0])]), percent)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group)) and kept.columns == SCHEMA.replace(
        " long", "").replace(" string", "").split(", ")


def test_first_shingles_are_not_kept_on_disk(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(near_duplicates, "stored", lambda df, label: kept.append(df.columns) or stored(df, label))
    near_duplicates.near_duplicates(frame(spark, [(i, prose(i, 40)) for i in range(20)])).collect()
    assert kept and not any("first" in columns for columns in kept)


@pytest.mark.parametrize("rows_at_once", ["1", "10000"])
def test_texts_with_a_common_template_form_few_pairs(spark, monkeypatch, rows_at_once):
    texts = [f"{COMMON} {COMMON} {COMMON} {prose(i, 30)}" for i in range(200)]
    sizes, store = {}, near_duplicates.stored

    def counted(df, label):
        out = store(df, label)
        sizes[label] = out.count()
        return out

    monkeypatch.setattr(near_duplicates, "stored", counted)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows_at_once)
    try:
        got = near_duplicates.near_duplicates(frame(spark, enumerate(texts)))
        assert got.filter("kept").count() == 200 and sizes["joining-pairs"] == 0 and sizes["shared-groups"] < 2000
    finally:
        spark.conf.set(setting, before)


def plain_overlap(text, items):
    words, hit, found = alnum_words(text), set(), set()
    for item_id, item in items:
        item = alnum_words(item)
        for i in range(max(1, len(item) - 12)) if item else ():
            window = item[i:i + 13]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_benchmark_overlap_matches_a_plain_search(spark):
    items = [(1, prose(1, 30)), (2, prose(2, 13)), (10, "Short Item of five words"), (11, "solo"), (12, None), (13, "..."),
             (14, prose(4, 9)), (15, prose(1, 30))]
    texts = [*ODD_TEXTS, prose(8, 40) + " " + prose(1, 30)[20:] + " end", items[1][1].upper(), "a short item of five words, solo solo!",
             prose(4, 9) + " " + prose(4, 9), " ".join(prose(1, 30).split()[:12]), prose(9, 400) + " solo"]
    table = spark.createDataFrame(items, "item_id long, text string")
    for blocks in (200_000, 7):
        for r in benchmark_overlap.overlap(frame(spark, enumerate(texts)), table, max_windows=blocks).collect():
            n, hit, found = plain_overlap(texts[r["doc_id"]], items)
            assert (r["n_words"], r["n_hit"], r["item_ids"]) == (n, hit, found), texts[r["doc_id"]]
            assert r["contaminated"] == (hit > 0 and 20 * hit >= n)
    assert benchmark_overlap.overlap(frame(spark, [(1, "a b")]), table.limit(0)).first()["contaminated"] is False


def test_boilerplate_goes_but_once(spark):
    notice = "all rights reserved by the made up company of nowhere"
    rows = [(i, f"{prose(i, 9)}\n{notice}\n{prose(i + 99, 9)}", "en", f"site{i}") for i in range(6)]
    copies = [(20 + i, prose(7, 12), "en", f"site{i}") for i in range(6)]
    odd = [(30, None, "en", None), (31, "", "en", "site1"), (32, f"{notice}\n{notice}", "en", "site1")]
    docs = frame(spark, rows + copies + odd)
    got = {r["doc_id"]: r for r in boilerplate.remove_boilerplate(docs).collect()}
    assert got[0]["text"] == rows[0][1] and got[3]["text"] == rows[3][1].replace(f"{notice}\n", "")
    assert all(got[i]["text"] == copies[i - 20][1] for i in range(20, 26))
    assert (got[30]["text"], got[31]["text"], got[32]["text"], got[32]["removed_lines"]) == (None, "", "", 2)
    assert boilerplate.remove_boilerplate(docs.limit(0)).count() == 0


def test_long_passages_count_as_boilerplate_sooner_than_short_lines(spark):
    passage, line = prose(500, 51), prose(501, 50)
    rows = [(i, f"{prose(i, 9)}\n{passage}\n{line}", "en", f"site{i}") for i in range(3)]
    two_sites = [(10 + i, f"{prose(10 + i, 9)}\n{prose(502, 60)}", "en", f"site{i % 2}") for i in range(4)]
    got = {r["doc_id"]: r["text"] for r in boilerplate.remove_boilerplate(frame(spark, rows + two_sites)).collect()}
    assert [passage in got[i] for i in range(3)] == [True, False, False] and all(line in got[i] for i in range(3))
    assert all(got[r[0]] == r[1] for r in two_sites)


def test_menu_lines_are_boilerplate_on_more_sites(spark):
    rows = [(i, f"Home | News | Contact\n{prose(i, 9)}\n \nsee below" if i < 7 else f"Home | News | Contact\n{prose(i, 9)}\n ",
             "en", f"site{i}") for i in range(8)]
    got = {r["doc_id"]: r["text"] for r in boilerplate.remove_boilerplate(frame(spark, rows)).collect()}
    assert got == {i: text if i == 0 else text.removeprefix("Home | News | Contact\n") for i, text, *_ in rows}


@pytest.mark.parametrize("site", ["site1", None])
def test_long_passages_go_on_a_single_site_and_over_several_lines(spark, site):
    lines = [prose(600, 45), prose(601, 10), prose(602, 3)]
    whole, broken = prose(603, 60), f"{lines[0]}\n{lines[1]}\n\n{lines[2]}"
    short = f"{prose(604, 30)}\n{prose(605, 20)}"
    rows = [(i, "\n".join([prose(i, 9), whole, prose(i + 50, 9), broken, prose(i + 99, 9), short]), "en", site) for i in range(6)]
    got = {r["doc_id"]: r["text"] for r in boilerplate.remove_boilerplate(frame(spark, rows)).collect()}
    assert got == {i: text if i == 0 else text.replace(f"{whole}\n", "").replace(f"{broken}\n", "") for i, text, *_ in rows}


def test_language_of_held_out_texts(spark):
    letters = {"xx": "abcde", "yy": "aklmo", "zz": "ßéñaç"}
    rng = random.Random(1)

    def text(lang):
        return " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(20))

    rows = [(i, text(lang), lang) for i in range(40) for lang in letters]
    models = language.learn_languages(frame(spark, rows + [(0, None, "xx"), (1, "abc", None)]))
    fresh = [(i, text(lang), lang) for i, lang in enumerate(list(letters) * 5)]
    got = language.classify(frame(spark, fresh + [(90, None), (91, "12 !"), (92, "😀")]), models, ["doc_id", "lang"]).collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 90 else "und") and 0 <= r["score"] <= 1 for r in got)
    nothing = language.learn_languages(frame(spark, []))
    assert language.classify(frame(spark, fresh[:2]), nothing, ["doc_id"]).filter("lang_pred = 'und'").count() == 2


def plain_letters(text):
    """Letters in lower case, one gap for each run of other characters after a letter."""
    return re.sub(r"[\W\d_]+", " ", (text or "").lower()).removeprefix(" ")


def plain_nats(learnt, text):
    """Nats per character under an interpolated Kneser-Ney model of the learnt texts, by its textbook formula."""
    def grams(t, size):
        t = "  " + plain_letters(t)  # a text starts as after a gap
        return [t[i - size + 1:i + 1] for i in range(2, len(t))]

    counts = [Counter(g for t in learnt for g in grams(t, 3))]
    for _ in range(2):
        counts.insert(0, Counter(g[1:] for g in counts[0]))

    def p(gram):
        if not gram:
            return 1 / (len(counts[0]) + 1)
        same = {g: n for g, n in counts[len(gram) - 1].items() if g[:-1] == gram[:-1]}
        if not same:
            return p(gram[1:])
        return (max(0, same.get(gram, 0) - 0.75) + 0.75 * len(same) * p(gram[1:])) / sum(same.values())

    found = grams(text, 3)
    return -sum(math.log(p(g)) for g in found) / max(1, len(found))


@pytest.mark.parametrize("max_grams", [language.MAX_GRAMS, 60])
def test_language_costs_match_the_textbook_formula(spark, max_grams):
    learnt = {"xx": [prose(700, 8), "Abba, cab!", None], "yy": ["Ñandú  él está; où 12 ça", prose(701, 3), ""], "zz": ["q"]}
    texts = [*ODD_TEXTS[:-4], "banana dorado", "ñandu está", "qq", "été 3 ñ", prose(702, 6), prose(702, 6)]
    models = language.learn_languages(frame(spark, [(0, t, lang) for lang in learnt for t in learnt[lang]]), max_grams)
    assert models.names == list(learnt) and (models.blocks > 3) == (max_grams == 60)
    rows = {r["doc_id"]: r for r in language.text_costs(frame(spark, enumerate(texts)), models, ["doc_id"]).collect()}
    got = {r["doc_id"]: r for r in language.classify(frame(spark, enumerate(texts)), models, ["doc_id"]).collect()}
    assert len(rows) == len(got) == len(texts)
    for i, text in enumerate(texts):
        plain = [plain_nats(own, text) for own in learnt.values()]
        assert rows[i]["costs_"] == pytest.approx(plain), text
        best = models.names[plain.index(min(plain))] if rows[i]["size_"] else "und"
        assert (got[i]["lang_pred"], rows[i]["size_"]) == (best, len(plain_letters(text)))


def test_a_rare_language_keeps_its_trigrams_beside_one_with_many_letters(spark):
    rng = random.Random(2)
    hot = "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(420_000))
    models = language.learn_languages(frame(spark, [(1, hot, "hot"), (2, hot, "hot"), (3, "ñaçé ßañé", "rare")]))
    trigrams = models.grams.filter(F.col("gram").between(language.THREE, language.AFTER_ONE - 1))
    assert models.names == ["hot", "rare"] and trigrams.filter("lang = 'hot'").count() > 419_000
    assert language.classify(frame(spark, [(4, "ßaçé ñañé")]), models, ["doc_id"]).first()["lang_pred"] == "rare"


def test_a_rare_language_rejects_noise_in_a_large_corpus(spark):
    common = spark.range(60_000).select(F.lit("common").alias("lang"), F.concat(F.lit("abc bad cab "), "id").alias("text"))
    rare = spark.createDataFrame([("rare", "ñaçé ñaçé ñaçé ñaçé")], "lang string, text string")
    models = language.learn_languages(common.union(rare))
    got = language.classify(frame(spark, [(1, "ñaçé ñaçé"), (2, "ééñ ççñ ñéé")]), models, ["doc_id"]).orderBy("doc_id").collect()
    assert [(r["lang_pred"], r["accepted"]) for r in got] == [("rare", True), ("rare", False)]


def test_topics_follow_the_words_and_not_the_language(spark):
    words = {(lang, topic): [f"{lang}{topic}{word}" for word in WORDS] for lang in ("en", "fr") for topic in ("law", "sea")}
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(words[lang, topic], k=40)), lang, topic) for i, (lang, topic) in enumerate([*words] * 30)]
    odd = [(900, None), (901, ""), (902, "to be or not"), (903, "lawbador", None), (904, "lawbador " * 5000)]
    found = mixing.with_topic(frame(spark, rows + odd), 2).select("doc_id", "lang", "source", "topic").collect()
    kinds = {(r["lang"], r["source"], r["topic"]) for r in found if r["doc_id"] < 900}
    assert len(kinds) == 4 and len({(lang, topic) for lang, _, topic in kinds}) == 4
    assert {r["doc_id"] for r in found if r["topic"] is None} == {900, 901, 902} and len(found) == 125


def test_word_profiles_are_worked_out_once(spark, monkeypatch):
    plans, keep = {}, mixing.stored

    def watched(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return keep(df, label)

    monkeypatch.setattr(mixing, "stored", watched)
    mixing.learn_topics(frame(spark, [(i, f"harbour{i % 3} vessel{i % 5}", "en", "a") for i in range(20)]), 2)
    assert plans["profiles"].count("ArrowEvalPython") == 1


def test_raked_weights_reach_every_target(spark):
    rows = [(i, prose(i, 20 + i % 30), "en" if i % 5 else None, f"s{i % 3}") for i in range(300)] + [(999, None, "en", "s1")]
    docs = mixing.with_tokens(mixing.with_topic(frame(spark, rows), 4))
    cells = mixing.token_cells(docs)
    targets = {m: cells.select(m).distinct().withColumn("target", F.lit(1.0)) for m in mixing.MARGINS}
    fitted = mixing.rake(cells, targets)
    for margin in mixing.MARGINS:
        sums = [r["t"] for r in fitted.groupBy(margin).agg(F.sum(F.col("tokens") * F.col("weight")).alias("t")).collect()]
        assert max(sums) < 1.05 * min(sums)
    assert fitted.first()["gap"] <= 0.01
    one_source = docs.filter("source = 's1' OR lang IS NULL AND source = 's0'")  # can't reach even shares in both
    torn = mixing.token_cells(one_source)
    assert mixing.rake(torn, {m: torn.select(m).distinct().withColumn("target", F.when(
        F.col(m)[m] == "s0", 9.0).otherwise(1.0)) for m in ("source", "lang")}).first()["gap"] > 0.01
    drawn = mixing.draw(docs, fitted)
    assert drawn.count() > 150 and drawn.filter("abs(copies - weight) >= 1 or doc_id = 999").count() == 0
    assert mixing.mix(frame(spark, [])).count() == 0
