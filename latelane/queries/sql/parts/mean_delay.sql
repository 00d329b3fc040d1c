(200 * sum(delay) + count(delay)) // (2 * count(delay)) / 100
