SELECT
    batch_date,
    (sum(downloads) FILTER (task = 1))::BIGINT AS text_generation,
    (sum(downloads) FILTER (task = 2))::BIGINT AS text_classification,
    (sum(downloads) FILTER (task = 3))::BIGINT AS token_classification,
    (sum(downloads) FILTER (task = 4))::BIGINT AS question_answering,
    (sum(downloads) FILTER (task = 5))::BIGINT AS translation,
    (sum(downloads) FILTER (task = 6))::BIGINT AS summarization,
    (sum(downloads) FILTER (task = 7))::BIGINT AS image_classification,
    (sum(downloads) FILTER (task = 8))::BIGINT AS object_detection,
    (sum(downloads) FILTER (task = 9))::BIGINT AS automatic_speech_recognition,
    (sum(downloads) FILTER (task = 10))::BIGINT AS text_to_image,
    (sum(downloads) FILTER (task IS NULL))::BIGINT AS other_tasks
FROM (
    SELECT
        batch_date, downloads,
        -- The tasks that are searched every day.
        list_position([
            'text-generation', 'text-classification', 'token-classification', 'question-answering', 'translation',
            'summarization', 'image-classification', 'object-detection', 'automatic-speech-recognition',
            'text-to-image'
        ], pipeline_tag) AS task
    FROM ${silver_models}
    WHERE is_high_quality
)
GROUP BY batch_date
