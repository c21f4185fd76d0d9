"""Private data, quality, toxicity, rules and mixing on small made-up tables."""

import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from aeromaint.llm import mixing, private_data, quality_ranking, quality_rules, toxicity

WORDS = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]


def prose(words=80):
    return ". ".join(" ".join(random.choices(WORDS, k=8)).capitalize() for _ in range(words // 8)) + "."


# All personal data below is made up for the test.
def test_spans_and_their_borders():
    text = ("Mail a.b+c@mail.example.com, not x@y; see https://example.com/a?b=1. IP 10.0.0.255 not 10.0.0.256, "
            "card 4539 1488 0343 6467 call +1 (504) 555-2652. TOKEN = \"9f14a7029c85\" iban GB82 WEST 1234 5698 7654 32")
    found = [(s.kind, text[s.start:s.end]) for s in private_data.find_spans(text)]
    assert found == [
        ("email", "a.b+c@mail.example.com"), ("url", "https://example.com/a?b=1"), ("ip", "10.0.0.255"),
        ("card", "4539 1488 0343 6467"), ("phone", "+1 (504) 555-2652"), ("account", "9f14a7029c85"),
        ("account", "GB82 WEST 1234 5698 7654 32")]
    assert private_data.masked("to a@b.cd now") == "to [EMAIL] now"


# All keys and account numbers below are made up for the test.
def test_announced_values_are_read_to_their_end():
    key, number = "0123456789abcdef" * 8, "GB82 WEST 1234 5698 7654 32"
    for before, value, after in [
        ("token = ", key, " and more"), ('token = "', key, '"'), ("api_key=", "sk_live_4eC39HqLyj/WD+a.rj==", ", then"),
        ('"password": "', "it's12345 or <so>", '", "user": "me"'),
        ("iban ", number, " by Friday"), ("IBAN: ", number, " BY FRIDAY AT 10"), ("iban ", number, ".")]:
        text = before + value + after
        assert [text[s.start:s.end] for s in private_data.find_spans(text) if s.kind == "account"] == [value]
    assert private_data.masked(f"token = {key} end") == "token = [ACCOUNT] end"
    for text in ("tokens 123456", "token_count=123456", "the account (see 12.34.56)", "token=password is long"):
        assert private_data.find_spans(text) == []
    assert private_data.masked('token=password "a123456"') == 'token=password "[ACCOUNT]"'
    assert private_data.find_spans("token=" * 100_000) == []


# All values below are made up for the test.
def test_usual_ways_to_write_identifiers():
    for before, value in [
        ("account number: ", "12345678"), ("my passport number ", "C01X00T47"), ("api-key: ", "sk_live_4eC39HqLyj"),
        ("apiKey: '", "9f14a7029c85"), ("API_Key=", "9f14a7029c85"), ("secret_key = ", "9f14a7029c85"),
        ("accessToken=", "9f14a7029c85"), ("Authorization: Bearer ", "9f14.a7029.c85"), ("password: ", "hunter22x"),
        ("Password=", "letmein"), ("my ssn is ", "123-45-6789"), ("ACCOUNT NO. ", "12345678"), ("İ. Token: ", "9f14a7029c85")]:
        text = before + value + " later"
        assert [text[s.start:s.end] for s in private_data.find_spans(text) if s.kind == "account"] == [value], text
    for text in ("The account is closed since 2019.", "a secret number of guests", "password is required", "bearer of news",
                 "the account manager met 12 clients", "Tokens: 123456", "passwords: many", "api keys are long", "passport id card"):
        assert private_data.find_spans(text) == [], text


def passes_luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


PLAIN = {  # each base kind by its pattern and a check of what the pattern finds
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda x: 14 <= len(re.sub("[^0-9]", "", x)) <= 19 and passes_luhn(re.sub("[^0-9]", "", x))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda x: 10 <= len(re.sub("[^0-9]", "", x)) <= 15),
}


def test_base_spans_equal_plain_patterns():
    random.seed(8)
    for alphabet, size in (("ab@@..-+ é1", 14), ("12.. 05", 18), ("0123456789 -", 20), ("+0123456789 ().-", 24)):
        for _ in range(4000):
            text = "".join(random.choices(alphabet, k=size))
            found = private_data.find_spans(text)
            for kind, (pattern, right) in PLAIN.items():
                want = [m.span() for m in re.finditer(pattern, text) if right(m[0])]
                assert [(s.start, s.end) for s in found if s.kind == kind] == want, (kind, text)


def test_private_data_of_odd_rows(spark, documents):
    docs = documents([None, "", "é a@b.cd", "1" * 50_000])
    rows = private_data.private_data_report(docs).orderBy("doc_id").collect()
    assert [r["n_email"] for r in rows] == [0, 0, 1, 0]
    assert [r["spans"] for r in rows] == ["", "", "email:2:8", ""]
    assert [r["text"] for r in private_data.mask_private_data(docs).orderBy("doc_id").collect()][:3] == [None, "", "é [EMAIL]"]


def labelled(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int")


def test_ranking_separates_held_out_documents(spark, documents):
    random.seed(9)
    labels = [int(i % 4 != 0) for i in range(400)]
    docs = documents([prose() if good else " | ".join(random.choices(WORDS, k=60)) for good in labels] + [None, ""])
    ranking = quality_ranking.train_ranking(docs, labelled(spark, labels), usable=F.col("doc_id") < 200)
    rows = quality_ranking.score_quality(docs, ranking).orderBy("doc_id").collect()
    assert sum(r["predicted"] == label for r, label in zip(rows[200:400], labels[200:])) >= 198
    assert len(rows) == 402 and all(0 <= r["score"] <= 1 for r in rows)
    nothing = quality_ranking.train_ranking(docs, labelled(spark, labels).where("false"))
    assert quality_ranking.score_quality(docs, nothing).where("predicted = 0").count() == 0


def test_ranking_is_fitted_to_every_pair(spark):
    random = np.random.default_rng(12)
    labels = (random.random(600) < 0.7).astype(float)
    features = random.random((600, len(quality_ranking.FEATURES))) + 0.3 * labels[:, None]
    rows = spark.createDataFrame([(row,) for row in np.c_[labels, features].tolist()], "row array<double>")
    ranking = quality_ranking.fit_ranking(rows, penalty=1e-3)
    x, weights = features / ranking.spread, np.array(ranking.weights)
    difference = (x[labels == 1][:, None] - x[labels == 0]).reshape(-1, x.shape[1])
    lost = 1 / (1 + np.exp(difference @ weights))
    # The loss over all pairs is at its least, so its slope is zero; that of 50,000 random pairs is not.
    assert np.abs(1e-3 * weights - difference.T @ lost / len(difference)).max() < 2e-4
    scores = ranking.scores(features)
    wrong = [((scores >= cut) != labels).sum() for cut in [*scores, 2]]
    assert ((scores >= quality_ranking.ACCEPTED) != labels).sum() <= min(wrong) + 1


def test_toxic_sentences_are_found(spark, documents):
    random.seed(10)
    labels = [int(i % 5 == 0) for i in range(400)]
    texts = [prose() + (" You are a Nastyword here. " if toxic else " ") + prose() for toxic in labels]
    docs = documents([*texts, None, ""])
    frame = labelled(spark, labels).withColumnRenamed("quality", "toxic")
    model = toxicity.train_toxicity(docs, frame, usable=F.col("doc_id") < 250)
    rows = toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [r["predicted"] for r in rows[:400]] == labels
    first = rows[0]["offending"][0]
    assert "Nastyword" in texts[0][first["start"]:first["end"]] and len(rows[0]["offending"]) == 1
    assert toxicity.train_toxicity(docs, frame.where("toxic = 0")).score("Nastyword") < 0.5


def test_words_beside_a_toxic_word_are_cues_too(spark, documents):
    random.seed(13)
    insults = ["nastyword", "vileword", "badword", "meanword", "rudeword"]
    labels = [int(i % 5 == 0) for i in range(300)]
    docs = documents([prose() + (" " + ". ".join(random.sample(insults, 3)) + ". " if toxic else " ") + prose()
                      for toxic in labels])
    model = toxicity.train_toxicity(docs, labelled(spark, labels).withColumnRenamed("quality", "toxic"))
    assert min(model.score(f"A {word}.") for word in insults) >= toxicity.TOXIC > model.score(prose())


def test_statistics_of_odd_texts(spark, documents):
    rows = quality_rules.text_statistics(documents(
        [None, "", "a b c a b c d", "x\nx\n \n y # $", "a b c"])).orderBy("doc_id").collect()
    got = [(r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in rows]
    assert got == [(0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (7, 7, 0, 0, 6), (5, 5, 2, 1, 0), (2, 4, 0, 0, 0)]


def test_rules_learn_what_labels_reject(spark, documents):
    random.seed(11)
    labels = [int(i % 3 != 0) for i in range(300)]
    docs = documents([prose() if good else prose().replace(" ", " # ") for good in labels] + [None])
    statistics = quality_rules.text_statistics(docs).persist()
    rows = quality_rules.judged_by_rules(statistics, labelled(spark, labels)).orderBy("doc_id").collect()
    assert [int(r["kept"]) for r in rows] == [*labels, 0]
    without = quality_rules.judged_by_rules(statistics, labelled(spark, labels).where("false"))
    assert without.where("kept = base_failed").count() == 0


def test_ten_kinds_of_junk_give_ten_rules(spark):
    random.seed(14)
    measures = quality_rules.MEASURES
    rows = []
    for i in range(3000):
        values = [random.choice((0.4, 0.5, 0.6)) for _ in measures]
        kind = i % 30  # ten kinds, each far too high or far too low in one measure
        if kind < 10:
            values[kind % 5] = 1.0 if kind < 5 else 0.0
        rows.append((*values, kind < 10, i % 3 == 0 if kind >= 10 else i // 30 % 3 == 0))
    labelled_rows = spark.createDataFrame(rows, ", ".join(f"{m} double" for m in measures) + ", bad boolean, pruning boolean")
    rules = quality_rules.learn_rules(labelled_rows.persist())
    found = labelled_rows.withColumn("rule", quality_rules.rule_number(rules))
    assert len(rules) == 10
    assert found.where("(rule > 0) != bad").count() == 0


def test_mix_uses_every_document_and_keeps_weights(spark, documents):
    random.seed(12)
    sources = ["large"] * 400 + ["small"] * 100 + ["tiny"] * 50 + [None] * 50
    docs = documents([" ".join(["t"] * random.randrange(1, 40)) for _ in sources], sources)
    rows = mixing.mix_sources(docs, max_repeats=2.0, block_tokens=1000).select(
        "row.doc_id", "row.source", "n_tokens", "block").collect()
    times = {}
    for r in rows:
        times[r["doc_id"]] = times.get(r["doc_id"], 0) + 1
    assert set(times) == set(range(600)) and max(times.values()) == 2
    blocks = {}
    for r in rows:
        blocks.setdefault(r["block"], {}).setdefault(r["source"], []).append(r["n_tokens"])
    total = sum(r["n_tokens"] for r in rows)
    large = sum(r["n_tokens"] for r in rows if r["source"] == "large") / total
    for number in sorted(blocks)[:-1]:
        inside = {name: sum(x) for name, x in blocks[number].items()}
        assert abs(inside["large"] / sum(inside.values()) - large) < 0.1


def test_even_mix_and_empty_tables(spark, documents):
    docs = documents(["a b"] * 30 + ["a b"] * 10, ["x"] * 30 + ["y"] * 10)
    even = mixing.mix_sources(docs, max_repeats=10.0)
    assert {r["source"]: r["count"] for r in even.groupBy("row.source").count().collect()} == {"x": 30, "y": 30}
    assert mixing.mix_sources(docs.where("false")).count() == 0
    assert mixing.mix_sources(documents([None, ""])).count() == 2


def test_mix_reaches_a_wanted_entropy(spark, documents):
    docs = documents(["a b"] * 600 + ["a b"] * 300 + ["a b"] * 100, ["x"] * 600 + ["y"] * 300 + ["z"] * 100)
    totals = docs.groupBy("source").agg(F.sum(mixing.word_tokens(F.col("text"))).alias("tokens")).persist()
    for wanted in (0.9, 0.95, 0.99):
        weights = [r["weight"] for r in mixing.temperature_weights(totals, max_repeats=100, target_entropy=wanted).weights.collect()]
        entropy = -sum(w * math.log(w) for w in weights) / math.log(3)
        assert abs(sum(weights) - 1) < 1e-9 and abs(entropy - wanted) < 1e-4
