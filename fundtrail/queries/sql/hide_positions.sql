SELECT * FROM {{request_diff: 'hide', 'exclude'}}
