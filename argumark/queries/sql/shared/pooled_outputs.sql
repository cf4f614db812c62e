usable_outputs AS (
    SELECT *, len(list_filter(attention_mask, lambda flag: flag = 1)) AS n_tokens
    FROM encoder_outputs
    WHERE len(hidden_states) = len(attention_mask)
      AND len(hidden_states) = len(list_filter(attention_mask, lambda flag: flag IN (0, 1)))
      AND len(hidden_states) = len(list_filter(hidden_states, lambda state: len(state) = 8))
      AND len(hidden_states) * 8 = len(list_filter(flatten(hidden_states), lambda value: isfinite(value)))
),
pooled AS (
    SELECT output_id AS item, 0 AS fold, dim, n_tokens,
           coalesce(list_sum(list_transform(hidden_states,
               lambda state, place: state[dim + 1]::DOUBLE * attention_mask[place])), 0)
               / greatest(n_tokens, 1e-9) AS pooled
    FROM (SELECT *, unnest(range(8)) AS dim FROM usable_outputs)
)
