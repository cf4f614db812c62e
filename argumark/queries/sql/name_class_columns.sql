WITH @pooled_outputs, @classified
SELECT item AS output_id, ineffective, adequate, effective FROM first_fold
