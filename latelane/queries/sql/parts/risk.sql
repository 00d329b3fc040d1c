(20 * (70 * sum(late) * count(delay) + 3 * sum(delay) * count(late)) + count(late) * count(delay))
    // (2 * count(late) * count(delay)) / 10
