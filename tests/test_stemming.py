from opinio.operators.stemming import stem_dictionary

STEMS = {"station": "station", "speed": "speed", "city": "citi", "cities": "citi", "stop": "stop", "stopped": "stop",
         "stopping": "stop", "agreed": "agree", "rooms": "room", "glass": "glass", "classes": "class", "family": "famili",
         "families": "famili", "quickly": "quick", "sing": "sing", "happiness": "happi", "day": "day", "bus": "bus", "": ""}


def test_stems_keep_short_words_and_join_forms(spark):
    found = stem_dictionary(spark.createDataFrame([(t,) for t in STEMS], "token string")).collect()
    assert {r.token: r.stem for r in found} == STEMS


def test_reviews_are_cleaned_once(spark):
    from opinio.plans.sentiment import stem_corpus
    from tests.conftest import data_dir
    plan = stem_corpus(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "hotel_reviews" not in plan and "negative_review" not in plan


def test_word_lists_are_not_searched_word_by_word(spark):
    from opinio.functions.text import remove_words
    texts = spark.createDataFrame([("the w3 room w30 was w300 fine",)], "text string").repartition(1)
    kept = texts.select(remove_words("text", [f"w{i}" for i in range(200)]).alias("text"))
    assert "INSET" in kept._jdf.queryExecution().optimizedPlan().toString()
    assert kept.first().text == "the room was w300 fine"
