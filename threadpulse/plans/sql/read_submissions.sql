SELECT id, title, score FROM submissions
