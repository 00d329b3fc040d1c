(2000 * sum(late) + count(*)) // (2 * count(*)) / 10
