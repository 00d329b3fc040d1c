make_timestamp(epoch_us(pulled_at_utc))::DATE
