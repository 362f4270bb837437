[
    TRY_CAST(bare AS DOUBLE)
    FOR bare IN [{{trimmed: replace(regexp_replace($value, '[,$%)]', '', 'g'), '(', '-')}}]
    IF regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST(bare AS DOUBLE))
][1]
