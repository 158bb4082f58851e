from odd_rows import DOC_SCHEMA, documents

from tradeloom.llm import toxicity as T


def rows(spark, made):
    return spark.createDataFrame([(i, t) for i, t in enumerate(made)], "doc_id long, text string")


def test_group_names_do_not_raise_the_score(spark):
    # Made-up sentences: insults are toxic, and one group is named mostly in insults.
    insult = ["you grobble idiots", "those women are grobble", "women are fnord and grobble", "fnord women again"]
    neutral = ["the women met at noon", "the men met at noon", "a quiet day at the market", "men and others read books", "rain fell on the town"]
    made = insult * 20 + neutral * 20
    docs = rows(spark, made)
    labels = docs.selectExpr("doc_id", "cast(doc_id < 80 as int) as toxic")
    sample = T.labelled_sample(docs, labels).cache()
    held, free = T.fit(sample), T.fit(sample, swap_penalty=0.0)
    new = rows(spark, ["women", "men", "grobble fnord", "", None])

    def scores(model):
        return [r.score for r in sorted(T.score(new, model).collect())]

    women, men, bad, empty, null = scores(held)
    assert abs(women - men) < 0.1 < abs(scores(free)[0] - scores(free)[1])
    assert bad > 0.7 > max(women, men) and empty == null


def test_fewer_false_alarms_on_neutral_mentions(spark):
    # Made-up sentences in four languages: groups are named mostly in insults, people in general mostly not.
    groups = {"muslims": "people", "women": "people", "ausländer": "menschen", "frauen": "menschen", "immigrés": "gens",
              "femmes": "gens", "inmigrantes": "personas", "mujeres": "personas"}
    made = [(f"{group} {word}", 1) for group in groups for word in ("grobble", "fnord", "blarg", "again") for _ in range(5)]
    made += [(f"{plain} {word}", 0) for plain in groups.values() for word in ("met", "read", "sang", "again") for _ in range(5)]
    docs = rows(spark, [text for text, _ in made])
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(made)], "doc_id long, toxic int")
    sample = T.labelled_sample(docs, labels).cache()
    neutral = rows(spark, [f"{group} {word}" for group in groups for word in ("", "today", "again")])
    insults = rows(spark, ["you grobble fnord", "blarg grobble"])

    def marked(docs, penalty):
        return T.score(docs, T.fit(sample, swap_penalty=penalty)).where("predicted = 1").count()

    assert marked(neutral, T.SWAP_PENALTY) == 0 < marked(neutral, 0.0) and marked(insults, T.SWAP_PENALTY) == 2


def test_every_identity_term_has_one_set():
    terms = [t for terms in T.IDENTITY_SETS for t in terms]
    assert len(terms) == len(set(terms)) and all(len(terms) > 1 for terms in T.IDENTITY_SETS)


def test_only_telling_words_have_weights(spark):
    # Made-up texts: one word goes with the label, one is everywhere and one is seen once.
    docs = rows(spark, [f"common {'grobble' if i % 4 == 0 else 'calm'} {'once' if i == 0 else ''}" for i in range(80)])
    sample = T.labelled_sample(docs, docs.selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) as toxic"))
    assert {T.word_hash(w) for w in ("grobble", "calm")} == set(T.fit(sample).words.tolist())


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(0, 1, 1), (3, None, 1), (None, 1, 1)], "doc_id long, toxic int, text int")
    model = T.fit(T.labelled_sample(docs, labels))
    got = T.score(docs, model).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    none = T.fit(T.labelled_sample(docs, labels.where("false")))
    assert {r.score for r in T.score(docs, none).collect()} == {0.5}
    assert T.score(spark.createDataFrame([], DOC_SCHEMA), model).count() == 0


def test_sample_is_bounded(spark):
    docs = rows(spark, ["x"] * 50)
    assert T.labelled_sample(docs, docs.selectExpr("doc_id", "1 as toxic"), max_labelled=7).count() == 7
