contains(lower(ticker), 'cash') OR contains(lower(name), 'cash')
