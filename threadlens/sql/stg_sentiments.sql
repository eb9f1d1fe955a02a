-- Staged sentiment rows: key over id and nine-decimal score text, decimal score, cleaned word lists.
SELECT
    md5(coalesce(reddit_obj_id, '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(CAST(CAST(sentiment_score AS DECIMAL(38, 9)) AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS sentiment_id,
    reddit_obj_id,
    reddit_obj_type,
    CAST(sentiment_score AS DECIMAL(38, 9)) AS sentiment_score,
    sentiment_label,
    translate(positive_words, '[]''', '') AS positive_words,
    translate(negative_words, '[]''', '') AS negative_words
FROM raw_sentiments
