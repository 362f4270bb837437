FROM {{judged_feed}} WHERE fault IS NULL OR fault = 'empty_name'
