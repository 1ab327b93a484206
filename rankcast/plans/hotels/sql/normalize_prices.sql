SELECT side, srch_id, prop_id, prop_country_id, raw_price_usd, price_usd, converted
FROM ${nightly_prices}
WHERE valid_price OR side = 'score'
