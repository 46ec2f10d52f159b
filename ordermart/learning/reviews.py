"""Sentiment classification and complaint topic modelling for review comments."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    lower,
    md5,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    to_json,
    translate,
    upper,
    when,
)

from ordermart.functions.times import date_key, month_key
from ordermart.models import domain
from ordermart.models.mart import Mart, MartSource, open_mart
from ordermart.operators.joins import lookup
from ordermart.operators.rows import top_n_per_key
from ordermart.operators.set_clusters import cluster_sets
from ordermart.session import create_local_df
from ordermart.storage import materialize, working_folder

NUM_HASH_FEATURES = 2**16
# A complaint word is at least this many times as frequent in negative reviews as in the others.
MIN_COMPLAINT_LIFT = 3

# Accented Portuguese letters and their unaccented equivalents. Customers use both spellings.
_ACCENTED = "áàâãéêíóôõúüç"
_PLAIN = "aaaaeeiooouuc"
_TOPICS_SCHEMA = "topic_id long, typical_words string, month_start_date date, reviews long, unhappy_reviews long, share double"


def words(text: Column | str) -> Column:
    """Tokenise the full text into lowercase words with accents removed."""
    normalized = translate(
        regexp_replace(lower(upper(text)), r"\p{M}", ""), _ACCENTED, _PLAIN
    )
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def get_commented_reviews(mart: Mart) -> DataFrame:
    """Return distinct reviews that have a date and a message, with `is_negative` (null for out-of-range scores)."""
    columns = [
        "review_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_at",
    ]
    reviews_df = mart["stg_order_reviews"].filter(
        col("review_comment_message") != domain.NO_MESSAGE
    )
    score = col("review_score")
    is_negative = when(
        score.between(domain.WORST_SCORE, domain.BEST_SCORE),
        score <= domain.LOW_REVIEW_SCORE,
    )
    distinct_df = (
        reviews_df.select(*columns).dropna(subset="review_creation_at").distinct()
    )
    return distinct_df.withColumn("is_negative", is_negative.cast("long"))


def review_sentiment_model(
    spark: SparkSession, source: MartSource, cutoff: date = domain.TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each commented review from `cutoff` on is negative, using only title and message.

    The model is a logistic regression on hashed unigrams and bigrams. Bigrams capture negation.
    """
    title = nullif(lower("review_comment_title"), lit(domain.NO_TITLE.lower()))
    text = concat_ws(" ", title, "review_comment_message")
    is_history = date_key("review_creation_at") < cutoff
    reviews_df = get_commented_reviews(open_mart(spark, source)).select(
        "review_id",
        "is_negative",
        is_history.alias("is_history"),
        words(text).alias("words"),
    )
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(
        materialize(reviews_df)
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    features_df = hashing_tf.transform(
        bigrams_df.withColumn("terms", concat("words", "pairs"))
    )
    train_df = features_df.filter("is_history AND is_negative IS NOT NULL")
    test_df = features_df.filter("NOT is_history")

    min_label, max_label = train_df.agg(
        F.min("is_negative"), F.max("is_negative")
    ).first()
    if min_label == max_label:
        return test_df.select(
            "review_id",
            "is_negative",
            lit(float(min_label or 0)).alias("negative_probability"),
        )
    regression = LogisticRegression(
        labelCol="is_negative",
        regParam=0.005,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    negative_probability = vector_to_array(col("probability"))[1].alias(
        "negative_probability"
    )
    model = _strip_training_summary(spark, regression.fit(train_df))
    return model.transform(test_df).select(
        "review_id", "is_negative", negative_probability
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its summary, whose session cannot be serialised to tasks after an `observe`."""
    with working_folder(spark) as work_dir:
        model.save(f"{work_dir}/model")
        return LogisticRegressionModel.load(f"{work_dir}/model")


def review_topics(
    spark: SparkSession, source: MartSource, topics: int = 10, typical_words: int = 4
) -> DataFrame:
    """Return complaint topics with their typical words and monthly share of negative commented reviews.

    Comments are split into clauses, because one comment often raises several issues. Each clause is reduced to its
    complaint words, and these word sets are clustered with cosine k-means. Clauses that share no word with any of
    the `topics` clusters form one extra topic. Topics are numbered by descending frequency. A review counts once for
    each topic it mentions, so a month's shares may sum to more than 1.
    """
    reviews_df = get_commented_reviews(open_mart(spark, source)).dropna(
        subset="is_negative"
    )
    clauses_df = reviews_df.select(
        md5(to_json(struct(*reviews_df.columns))).alias("review"),
        month_key("review_creation_at").alias("month_start_date"),
        "is_negative",
        posexplode(split("review_comment_message", r"[.,;!?\r\n]+")).alias(
            "clause", "text"
        ),
    )
    clauses_df = materialize(
        clauses_df.withColumn("words", array_distinct(words("text"))).drop("text")
    )
    negative_df = clauses_df.filter("is_negative = 1")
    complaint_words_df = lookup(
        negative_df.withColumn("word", explode("words")),
        _find_complaint_words(clauses_df),
        "word",
        "left_semi",
    )
    by_clause = complaint_words_df.groupBy("review", "month_start_date", "clause")
    complaints_df = materialize(
        by_clause.agg(sort_array(collect_set("word")).alias("words"))
    )

    # Cluster each distinct word set once, weighted by its frequency.
    word_sets_df = materialize(
        complaints_df.groupBy("words").agg(count("*").alias("uses"))
    )
    if word_sets_df.isEmpty():
        return create_local_df(spark, [], _TOPICS_SCHEMA)
    assignments_df = cluster_sets(word_sets_df, "words", "uses", topics)

    by_topic_month = lookup(complaints_df, assignments_df, "words", "inner").groupBy(
        "cluster", "month_start_date"
    )
    monthly_df = by_topic_month.agg(count_distinct("review").alias("reviews"))
    totals_df = negative_df.groupBy("month_start_date").agg(
        count_distinct("review").alias("unhappy_reviews")
    )
    topics_df = monthly_df.join(
        _describe_clusters(assignments_df, typical_words), "cluster"
    ).join(totals_df, "month_start_date")
    counts_df = topics_df.select(
        "topic_id", "typical_words", "month_start_date", "reviews", "unhappy_reviews"
    )
    return counts_df.withColumn("share", col("reviews") / col("unhappy_reviews"))


def _find_complaint_words(clauses_df: DataFrame) -> DataFrame:
    """Return recurring words with high lift in negative reviews. Filtering on lift needs no stop word list."""
    num_negative, num_other = clauses_df.selectExpr(
        "count_if(is_negative = 1)", "count_if(is_negative = 0)"
    ).first()
    by_word = clauses_df.selectExpr("is_negative", "explode(words) AS word").groupBy(
        "word"
    )
    word_counts_df = by_word.agg(
        expr("count_if(is_negative = 1) AS unhappy"),
        expr("count_if(is_negative = 0) AS others"),
    )
    has_high_lift = col("unhappy") / max(num_negative, 1) >= MIN_COMPLAINT_LIFT * col(
        "others"
    ) / max(num_other, 1)
    return word_counts_df.filter(has_high_lift & (col("unhappy") > 1)).select("word")


def _describe_clusters(assignments_df: DataFrame, typical_words: int) -> DataFrame:
    """Return each cluster's frequency rank as `topic_id`, and its top words at least half as frequent as the first."""
    by_cluster_word = assignments_df.selectExpr(
        "cluster", "uses", "explode(words) AS word"
    ).groupBy("cluster", "word")
    word_counts_df = by_cluster_word.agg(F.sum("uses").alias("uses"))
    top_words_df = top_n_per_key(
        word_counts_df, ["cluster"], [desc("uses"), "word"], typical_words, "rank"
    )
    typical_df = top_words_df.withColumn(
        "most", F.max("uses").over(Window.partitionBy("cluster"))
    ).filter("uses * 2 >= most")
    topic_label = array_join(
        sort_array(collect_list(struct("rank", "word")))["word"], " "
    ).alias("typical_words")
    clusters_df = typical_df.groupBy("cluster").agg(
        topic_label, F.max("uses").alias("uses")
    )
    sort_key = struct(-col("uses"), "typical_words", "cluster")
    ranked_df = clusters_df.agg(sort_array(collect_list(sort_key)).alias("all"))
    return ranked_df.selectExpr("posexplode(all) AS (index, topic)").selectExpr(
        "topic.cluster", "bigint(index + 1) AS topic_id", "topic.typical_words"
    )
