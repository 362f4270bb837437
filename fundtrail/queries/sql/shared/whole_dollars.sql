format('{}${:,.0f}', if(round($value, 2) < 0, '-', ''), abs(round($value, 2)))
