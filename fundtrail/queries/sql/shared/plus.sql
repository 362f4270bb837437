if($value < 0, '', '+')
