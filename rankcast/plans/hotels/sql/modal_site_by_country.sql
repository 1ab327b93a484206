SELECT visitor_location_country_id, site_id, count(*) AS site_country_cnt
FROM ${pooled_impressions}
GROUP BY visitor_location_country_id, site_id
QUALIFY row_number() OVER (PARTITION BY visitor_location_country_id ORDER BY count(*) DESC, site_id) = 1
