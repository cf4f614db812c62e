WITH @corpus_scores
SELECT pos, essay_id, discourse_id, ineffective, adequate, effective FROM scorable JOIN first_fold ON item = pos
