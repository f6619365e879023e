WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS repos
    FROM (SELECT DISTINCT repo_id, unnest(topics) AS topic FROM ${current_repos})
    WHERE length(topic) > 2
)
SELECT
    a.topic AS topic_a, b.topic AS topic_b, count(*) AS pair_count, a.repos AS count_a, b.repos AS count_b,
    count(*) * (SELECT count(DISTINCT repo_id) FROM tagged) / (a.repos * b.repos) AS lift
FROM tagged a JOIN tagged b ON a.repo_id = b.repo_id AND a.topic < b.topic
GROUP BY a.topic, b.topic, a.repos, b.repos
HAVING count(*) >= 2
