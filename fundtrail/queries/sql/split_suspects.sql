SELECT
    fund, start_date, end_date, ticker,
    if(end_shares > start_shares, 'split', 'reverse_split') AS kind,
    end_shares / start_shares AS share_ratio,
    end_market_value / start_market_value AS value_ratio
FROM {{consecutive_diff: holdings}}
WHERE start_shares > 0 AND end_shares > 0 AND start_market_value > 0 AND end_market_value > 0
    AND value_ratio BETWEEN 0.8 AND 1.25
    AND (share_ratio >= 1.8 OR share_ratio <= 0.55)
