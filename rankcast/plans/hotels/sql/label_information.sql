-- Each feature of `observations`, in twenty bins, against the label.
WITH binned AS (
    SELECT feature, label, 20 * (rank() OVER (own ORDER BY value) - 1) // count(*) OVER own AS bin
    FROM observations
    WINDOW own AS (PARTITION BY feature)
),
joint AS (
    SELECT feature, bin, label, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS p
    FROM binned
    GROUP BY feature, bin, label
),
margins AS (
    SELECT *, sum(p) OVER (PARTITION BY feature, bin) AS a, sum(p) OVER (PARTITION BY feature, label) AS b FROM joint
)
SELECT feature, count(DISTINCT bin)::INT AS bins_used, sum(p * ln(p / (a * b))) AS mutual_information
FROM margins
GROUP BY feature
