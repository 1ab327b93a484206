SELECT 'train' AS side, * FROM train_impressions
UNION ALL BY NAME
SELECT 'score' AS side, * FROM score_impressions
