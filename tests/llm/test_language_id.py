from demandcast.llm.language_id import label_languages, languages_job, learn_languages

DOCS = "doc_id bigint, text string, lang string"
ENGLISH, GERMAN, RUSSIAN = "the weather is nice and they went there with others ", "das wetter ist schön und der hund schläft ", "это просто текст на русском "


def test_spans_scripts_and_odd_rows(make):
    rows = [(i, t * 5, lang) for i in range(20) for t, lang in ((ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru"))]
    model = learn_languages(make(rows + [(None, None, "en"), (1, "x", None)], DOCS))
    mixed = ENGLISH * 3 + GERMAN * 2 + RUSSIAN
    assert [s[0] for s in model.spans(mixed)] == ["en", "de", "ru"]
    odd = make([(1, None), (2, " 12 !"), (3, mixed), (3, GERMAN * 9000), (4, "погода")], "doc_id bigint, text string")
    found = sorted((r.doc_id, r.lang_pred) for r in label_languages(odd, model).collect())
    assert found == [(1, "und"), (2, "und"), (3, "de"), (3, "en"), (4, "ru")]
    assert label_languages(odd.limit(0), model).count() == 0
    assert learn_languages(make([], DOCS)).predict(["some text"])[0] == ["und"]
    named = odd.selectExpr("doc_id", "text", "1 AS score", "'x' AS Lang_Pred")
    assert sorted((r.doc_id, r.lang_pred) for r in label_languages(named, model).collect()) == found


def test_texts_side_by_side_are_labelled_as_alone(monkeypatch):
    import numpy as np

    from demandcast.llm.language_id import LanguageModel

    rng, model = np.random.default_rng(4), LanguageModel({x: {} for x in "abcd"}, {})
    sizes = rng.integers(0, 60, 200)
    costs = rng.choice([0.0, 1.0, 4.0], (sizes.sum(), 4))
    monkeypatch.setattr(model, "text_costs", lambda words: costs[words])
    words, ends = list(range(sizes.sum())), np.cumsum(sizes)
    alone = [model.path(words[e - n:e]) for e, n in zip(ends, sizes) if n]
    assert (model.paths(words, sizes) == np.concatenate(alone)).all()


def test_held_out_accuracy(spark, tables):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    found = [r for r in languages_job(spark, tables).collect() if r.held_out and langs[r.doc_id]]
    assert found and sum(r.lang_pred == langs[r.doc_id] for r in found) >= 0.97 * len(found)


def test_path_is_the_cheapest(monkeypatch):
    import numpy as np

    from demandcast.llm.language_id import SWITCH, LanguageModel

    rng, model = np.random.default_rng(2), LanguageModel({x: {} for x in "abc"}, {})
    two_halves = np.array([[0, 4, 1.9]] * 3 + [[4, 0, 1.9]] * 3)  # each half saves 5.7 over the third language
    tables = [rng.choice([0.0, 1.0, 4.0], (12, 3)) * rng.choice([0.3, 1.0], 3) for _ in range(300)]
    for costs in [two_halves, *tables]:
        monkeypatch.setattr(model, "text_costs", lambda words: costs)
        path = model.path(["w"] * len(costs))
        total = np.zeros(3)
        for cost in costs:
            total = np.minimum(total, total.min() + SWITCH) + cost
        own = costs[np.arange(len(costs)), path].sum() + SWITCH * (path[1:] != path[:-1]).sum()
        assert abs(own - total.min()) < 1e-6
