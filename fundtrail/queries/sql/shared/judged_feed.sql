WITH lines AS {{feed_text}}
FROM {{judged_lines: delivery_id, fund}}
