SELECT * FROM ${topic_trends} ORDER BY topic_rank, topic LIMIT 20
